WITH food AS (
    SELECT * FROM recall_updates WHERE product_type = 'Food' AND recall_number <> ''
)
SELECT recall_number, run_date AS alert_date, recalling_firm,
       EXISTS (
           SELECT 1 FROM food AS earlier
           WHERE earlier.recall_number = food.recall_number AND earlier.run_date < food.run_date
             AND earlier.classification IN ('Class II', 'Class III')
       ) AS was_upgraded
FROM food
WHERE classification = 'Class I'
QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY run_date, delivery_id) = 1
