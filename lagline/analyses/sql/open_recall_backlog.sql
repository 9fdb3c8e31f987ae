-- uses: typed_recalls
WITH spans AS (
    SELECT is_high_severity, date_trunc('month', recall_initiation_day) AS begun,
           date_trunc('month', termination_day) AS ended
    FROM typed_recalls
    WHERE recall_initiation_day IS NOT NULL
      AND (termination_day IS NULL OR termination_day >= recall_initiation_day)
), months AS (
    SELECT unnest(generate_series(min(begun), max(greatest(begun, ended)), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM spans
)
SELECT is_high_severity, month_start, count(*) FILTER (begun = month_start) AS opened,
       count(*) FILTER (ended = month_start) AS closed,
       count(*) FILTER (begun <= month_start AND (ended IS NULL OR ended > month_start))
           AS open_at_end
FROM spans, months
GROUP BY ALL
