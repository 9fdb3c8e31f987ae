-- uses: lag_summaries
SELECT left_out - 16 AS rolled_up, outbreak_year, pathogen_category, food_category, classification,
       matched_outbreaks, avg_days_to_recall, median_days_to_recall, total_illnesses
FROM lag_summaries
WHERE primary_pathogen IS NULL
