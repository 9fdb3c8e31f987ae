-- uses: lag_summaries
SELECT classification, classification IS NOT DISTINCT FROM 'Class I' AS is_high_severity,
       pathogen_category, matched_outbreaks, avg_days_to_recall, median_days_to_recall,
       total_illnesses, total_hospitalizations, total_deaths
FROM lag_summaries
WHERE left_out = '0b11010'::INTEGER
