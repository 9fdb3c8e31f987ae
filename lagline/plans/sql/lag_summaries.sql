-- uses: match_first_recall
-- The measures of the marts and the cube. `left_out` has a bit for each column not grouped by.
SELECT grouping(primary_pathogen, outbreak_year, pathogen_category, food_category, classification)
           AS left_out,
       primary_pathogen, outbreak_year, pathogen_category, food_category, classification,
       count(*) AS matched_outbreaks,
       sum(days_to_recall) AS total_days,
       ((20 * total_days + count(*)) // (2 * count(*))) / 10 AS avg_days_to_recall,
       quantile_cont(days_to_recall, 0.5) AS median_days_to_recall,
       min(days_to_recall) AS min_days_to_recall,
       max(days_to_recall) AS max_days_to_recall,
       sum(COLUMNS('^(illnesses|hospitalizations|deaths)$'))::BIGINT AS 'total_\1'
FROM (
    SELECT * REPLACE (ifnull(food_category, 'Unknown') AS food_category),
           string_split(pathogen_raw, ';')[1] AS primary_pathogen
    FROM match_first_recall
)
GROUP BY GROUPING SETS (
    (pathogen_category, primary_pathogen),
    CUBE (outbreak_year, pathogen_category, food_category, classification)
)
HAVING count(*) > 0
