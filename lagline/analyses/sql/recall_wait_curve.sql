-- uses: stage_recalls, tag_outbreaks, candidates
WITH subjects AS (
    SELECT DISTINCT outbreak_id, pathogen_category,
           (SELECT max(recall_initiation_date) FROM stage_recalls) - outbreak_date AS watched
    FROM tag_outbreaks
), waits AS (
    SELECT pathogen_category, min(days_to_recall) AS days,
           ifnull(days, least(180, watched)) AS wait_day
    FROM subjects LEFT JOIN candidates USING (outbreak_id, pathogen_category)
    WHERE watched >= 0
    GROUP BY outbreak_id, pathogen_category, watched
), steps AS (
    SELECT pathogen_category, wait_day,
           sum(count(*)) OVER (PARTITION BY pathogen_category ORDER BY wait_day DESC)::BIGINT
               AS at_risk,
           count(days) AS recalled, count(*) - count(days) AS censored
    FROM waits
    GROUP BY pathogen_category, wait_day
)
SELECT *,
       product(1 - recalled / at_risk) OVER (PARTITION BY pathogen_category ORDER BY wait_day)
           AS still_waiting
FROM steps
