-- uses: pathogen_recalls
WITH gaps AS (
    SELECT *, recall_initiation_date - lag(recall_initiation_date) OVER (
                  PARTITION BY pathogen_keyword ORDER BY recall_initiation_date) AS gap
    FROM pathogen_recalls
    WHERE recall_initiation_date IS NOT NULL
), waves AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (
                  PARTITION BY pathogen_keyword ORDER BY recall_initiation_date) AS wave
    FROM gaps
)
SELECT pathogen_keyword, min(recall_initiation_date) AS wave_start,
       max(recall_initiation_date) AS wave_end, count(*) AS recalls,
       count(*) FILTER (is_high_severity) AS high_severity_recalls
FROM waves
GROUP BY pathogen_keyword, wave
