-- uses: candidates
SELECT outbreak_id, first_days AS days_to_recall, count(*) AS candidate_recalls,
       count(DISTINCT recalling_firm) AS candidate_firms,
       count(*) FILTER (days = first_days) AS tied_recalls,
       min(days) FILTER (days > first_days) - first_days AS days_to_runner_up
FROM (
    SELECT DISTINCT outbreak_id, recall_row, recalling_firm, days_to_recall AS days,
           min(days_to_recall) OVER (PARTITION BY outbreak_id) AS first_days
    FROM candidates
)
GROUP BY outbreak_id, first_days
