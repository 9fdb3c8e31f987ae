-- uses: stage_recalls
SELECT recall_number, count(*) AS row_count, count(DISTINCT to_json(version)) AS versions,
       count(DISTINCT recalling_firm) AS firms,
       min(recall_initiation_date) AS first_date, max(recall_initiation_date) AS last_date
FROM (SELECT * EXCLUDE (ingested_at) FROM stage_recalls) AS version
GROUP BY recall_number
HAVING count(recall_number) > 1
