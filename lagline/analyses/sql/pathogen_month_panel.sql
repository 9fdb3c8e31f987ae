-- uses: stage_outbreaks, pathogen_outbreaks, pathogen_recalls
SELECT pathogen_keyword, month_start, ifnull(outbreaks, 0) AS outbreaks,
       ifnull(illnesses, 0)::BIGINT AS illnesses, ifnull(recalls, 0) AS recalls,
       ifnull(severe, 0) AS high_severity_recalls
FROM (SELECT DISTINCT pathogen_keyword FROM pathogen_mapping)
CROSS JOIN (
    SELECT unnest(generate_series(min(outbreak_date), max(outbreak_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM stage_outbreaks
)
LEFT JOIN (
    SELECT pathogen_keyword, outbreak_date AS month_start, count(*) AS outbreaks,
           sum(illnesses) AS illnesses
    FROM pathogen_outbreaks
    GROUP BY ALL
) USING (pathogen_keyword, month_start)
LEFT JOIN (
    SELECT pathogen_keyword, date_trunc('month', recall_initiation_date)::DATE AS month_start,
           count(*) AS recalls, count(*) FILTER (is_high_severity) AS severe
    FROM pathogen_recalls
    GROUP BY ALL
) USING (pathogen_keyword, month_start)
