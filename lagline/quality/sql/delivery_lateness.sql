SELECT run_date,
       greatest((ingested_at AT TIME ZONE 'UTC')::DATE - run_date, 0) // 7 AS weeks_late,
       count(*) AS deliveries,
       sum(deliveries) OVER (PARTITION BY run_date ORDER BY weeks_late)
           / sum(deliveries) OVER (PARTITION BY run_date) AS share_arrived
FROM recall_updates
GROUP BY run_date, weeks_late
