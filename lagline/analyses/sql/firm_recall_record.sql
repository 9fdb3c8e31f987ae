-- uses: stage_recalls
SELECT recalling_firm, count(*) AS recalls,
       count(*) FILTER (is_high_severity) AS high_severity_recalls,
       count(DISTINCT recall_initiation_date) AS recall_days,
       min(recall_initiation_date) AS first_date, max(recall_initiation_date) AS last_date,
       count(*) FILTER (gap BETWEEN 1 AND 365) AS repeats_within_year,
       quantile_cont(nullif(gap, 0), 0.5) AS median_gap_days
FROM (
    SELECT *, recall_initiation_date - lag(recall_initiation_date) OVER (
                  PARTITION BY recalling_firm ORDER BY recall_initiation_date) AS gap
    FROM stage_recalls
    WHERE recalling_firm <> ''
)
GROUP BY recalling_firm
