-- uses: match_first_recall
SELECT recall_number, recall_initiation_date, count(*) AS outbreaks,
       count(DISTINCT state) AS states, sum(illnesses)::BIGINT AS total_illnesses,
       min(days_to_recall) AS min_days_to_recall, max(days_to_recall) AS max_days_to_recall,
       count(*) / sum(count(*)) OVER () AS share_of_matches
FROM match_first_recall
GROUP BY recall_number, recall_initiation_date
