SELECT run_date, recall_number, status, classification, product_type, product_description,
       reason_for_recall, recalling_firm, city, state, country, distribution_pattern,
       voluntary_mandated,
       days[1] AS recall_initiation_date, days[2] AS report_date,
       days[3] AS center_classification_date,
       year(days[1]) AS recall_year, month(days[1]) AS recall_month,
       classification IS NOT DISTINCT FROM 'Class I' AS is_high_severity
FROM (
    SELECT DISTINCT * EXCLUDE (delivery_id, ingested_at),
           [CASE WHEN regexp_full_match(text, '[0-9]{8}') AND NOT starts_with(text, '0000')
                 THEN try_strptime(text, '%Y%m%d')::DATE END
            FOR text IN [recall_initiation_date, report_date, center_classification_date]] AS days
    FROM recall_updates
    WHERE product_type = 'Food' AND length(recall_initiation_date) > 0
)
