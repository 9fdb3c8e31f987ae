-- uses: tag_recalls, pathogen_outbreaks
SELECT recalls.*, count(outbreak_id) AS prior_outbreaks, sum(illnesses)::BIGINT AS prior_illnesses,
       min(recall_initiation_date - outbreak_date) AS days_since_outbreak
FROM (
    SELECT DISTINCT recall_number, recall_initiation_date, pathogen_keyword
    FROM tag_recalls
    WHERE recall_initiation_date IS NOT NULL
) AS recalls
LEFT JOIN pathogen_outbreaks AS earlier
  ON earlier.pathogen_keyword = recalls.pathogen_keyword
 AND outbreak_date BETWEEN recall_initiation_date - 180 AND recall_initiation_date
GROUP BY ALL
