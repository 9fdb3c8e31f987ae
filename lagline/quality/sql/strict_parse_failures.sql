-- uses: typed_recalls, typed_outbreaks
SELECT table_name, column_name, raw_value, count(*) AS row_count,
       column_name NOT IN ('illnesses', 'hospitalizations', 'deaths') AS stops_strict_run
FROM (
    SELECT 'raw_recalls', 'recall_initiation_date', recall_initiation_date
    FROM typed_recalls WHERE recall_initiation_day IS NULL
    UNION ALL
    SELECT 'raw_recalls', 'report_date', report_date
    FROM typed_recalls WHERE report_day IS NULL
    UNION ALL
    SELECT 'raw_recalls', 'center_classification_date', center_classification_date
    FROM typed_recalls WHERE center_classification_day IS NULL
    UNION ALL
    SELECT 'raw_outbreaks', 'year', year
    FROM typed_outbreaks WHERE ifnull(year_number, 0) NOT BETWEEN 1000 AND 9999
    UNION ALL
    SELECT 'raw_outbreaks', 'month', month
    FROM typed_outbreaks WHERE ifnull(month_number, 0) NOT BETWEEN 1 AND 12
    UNION ALL
    SELECT 'raw_outbreaks', 'illnesses', illnesses
    FROM typed_outbreaks WHERE illnesses_number IS NULL
    UNION ALL
    SELECT 'raw_outbreaks', 'hospitalizations', hospitalizations
    FROM typed_outbreaks WHERE hospitalizations_number IS NULL
    UNION ALL
    SELECT 'raw_outbreaks', 'deaths', deaths
    FROM typed_outbreaks WHERE deaths_number IS NULL
) AS lost (table_name, column_name, raw_value)
WHERE raw_value IS NOT NULL
GROUP BY ALL
