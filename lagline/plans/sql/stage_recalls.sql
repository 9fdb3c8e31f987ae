-- uses: typed_recalls
SELECT recall_number, status, classification, product_type, product_description, reason_for_recall,
       recalling_firm, city, state, country, distribution_pattern, voluntary_mandated,
       recall_initiation_day AS recall_initiation_date,
       report_day AS report_date,
       center_classification_day AS center_classification_date,
       year(recall_initiation_day) AS recall_year,
       month(recall_initiation_day) AS recall_month,
       is_high_severity, ingested_at
FROM typed_recalls
