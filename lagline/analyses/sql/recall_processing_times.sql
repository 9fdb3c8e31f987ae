-- uses: typed_recalls
SELECT year(recall_initiation_day) AS recall_year, classification, milestone,
       count(*) - count(days) AS missing, count(*) FILTER (days < 0) AS out_of_order,
       count(*) FILTER (days >= 0) AS measured, avg(days) FILTER (days >= 0) AS avg_days,
       quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days,
       quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days
FROM (
    SELECT *, unnest(['classified', 'reported', 'terminated']) AS milestone,
           unnest([center_classification_day, report_day, termination_day])
               - recall_initiation_day AS days
    FROM typed_recalls
    WHERE recall_initiation_day IS NOT NULL
)
GROUP BY ALL
