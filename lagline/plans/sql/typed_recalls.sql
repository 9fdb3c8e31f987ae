-- The raw recalls that staging keeps, each date text followed by the day that it names.
SELECT *,
       CASE WHEN regexp_full_match(COLUMNS('(.*)_date$'), '[0-9]{8}')
             AND NOT starts_with(COLUMNS('(.*)_date$'), '0000')
            THEN try_strptime(COLUMNS('(.*)_date$'), '%Y%m%d')::DATE END AS '\1_day',
       classification IS NOT DISTINCT FROM 'Class I' AS is_high_severity
FROM raw_recalls
WHERE product_type = 'Food' AND length(recall_initiation_date) > 0
