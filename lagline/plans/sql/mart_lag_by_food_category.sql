-- uses: lag_summaries
SELECT food_category, pathogen_category, matched_outbreaks, avg_days_to_recall,
       median_days_to_recall, total_illnesses, total_hospitalizations, total_deaths
FROM lag_summaries
WHERE left_out = '0b11001'::INTEGER
