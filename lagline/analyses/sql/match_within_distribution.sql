-- uses: candidates
SELECT outbreak_id, state, recall_number, recall_initiation_date, pathogen_category,
       days_to_recall, days_to_recall - plain_days AS extra_days
FROM (SELECT *, min(days_to_recall) OVER (PARTITION BY outbreak_id) AS plain_days FROM candidates)
WHERE state = 'Multistate'
   OR strpos(lower(distribution_pattern), 'nationwide') > 0
   OR strpos(lower(distribution_pattern), lower(nullif(state, ''))) > 0
QUALIFY preference = min(preference) OVER (PARTITION BY outbreak_id)
