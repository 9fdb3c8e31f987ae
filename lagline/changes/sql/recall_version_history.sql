WITH weekly AS (
    SELECT * FROM recall_updates
    WHERE recall_number <> ''
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY recall_number, run_date)
), starts AS (
    SELECT * FROM weekly
    WINDOW runs AS (PARTITION BY recall_number ORDER BY run_date)
    QUALIFY row_number() OVER runs = 1
         OR status IS DISTINCT FROM lag(status) OVER runs
         OR classification IS DISTINCT FROM lag(classification) OVER runs
)
SELECT recall_number, row_number() OVER runs AS version, status, classification,
       run_date AS valid_from, lead(run_date) OVER runs AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW runs AS (PARTITION BY recall_number ORDER BY run_date)
