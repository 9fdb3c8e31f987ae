-- uses: candidates
SELECT outbreak_id, pathogen_keyword, fda_keyword, recall_initiation_date, pathogen_category,
       days_to_recall, count(*) AS recalls, min(recall_number) AS first_recall_number
FROM candidates
GROUP BY ALL
