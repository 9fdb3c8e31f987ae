SELECT recall_number, run_date, status, classification, recalling_firm,
       min(run_date) OVER (PARTITION BY recall_number) AS first_run_date,
       count(*) OVER (PARTITION BY recall_number) AS deliveries
FROM recall_updates
WHERE recall_number <> ''
QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY run_date DESC, delivery_id DESC) = 1
