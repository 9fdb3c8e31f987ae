WITH winners AS (
    SELECT * FROM recall_updates
    WHERE recall_number <> ''
    QUALIFY row_number() OVER (
        PARTITION BY recall_number ORDER BY run_date DESC, delivery_id DESC) = 1
)
SELECT * EXCLUDE (ingested_at), NULL::DATE AS run_date, 'kept' AS change
FROM raw_recalls ANTI JOIN winners USING (recall_number)
UNION ALL
SELECT * EXCLUDE (delivery_id, run_date, ingested_at), run_date,
       if(recall_number IN (SELECT recall_number FROM raw_recalls), 'updated', 'inserted')
FROM winners
