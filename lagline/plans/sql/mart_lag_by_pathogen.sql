-- uses: lag_summaries
SELECT pathogen_category, primary_pathogen, matched_outbreaks, COLUMNS('_days_to_recall$'),
       total_illnesses, total_hospitalizations, total_deaths
FROM lag_summaries
WHERE primary_pathogen IS NOT NULL
