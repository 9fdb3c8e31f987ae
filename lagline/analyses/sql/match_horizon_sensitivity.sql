-- uses: tag_outbreaks, tag_recalls
SELECT horizon_days, pathogen_category, count(*) AS matched_outbreaks,
       avg(days) AS avg_days_to_recall, quantile_cont(days, 0.5) AS median_days_to_recall
FROM (
    SELECT horizon_days, pathogen_category, recall_initiation_date - outbreak_date AS days
    FROM tag_outbreaks
    JOIN tag_recalls USING (pathogen_keyword, fda_keyword, pathogen_category)
    JOIN unnest([30, 60, 90, 180, 365]::BIGINT[]) AS horizons (horizon_days)
      ON recall_initiation_date - outbreak_date BETWEEN 0 AND horizon_days
    QUALIFY row_number() OVER (
        PARTITION BY horizon_days, outbreak_id
        ORDER BY recall_initiation_date, recall_number, pathogen_category) = 1
)
GROUP BY ALL
