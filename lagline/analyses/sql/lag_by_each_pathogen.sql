-- uses: pathogen_outbreaks, candidates
SELECT pathogen_keyword, count(outbreak_date) AS outbreaks, count(days) AS matched_outbreaks,
       avg(days) AS avg_days_to_recall, quantile_cont(days, 0.5) AS median_days_to_recall,
       matched_outbreaks / nullif(outbreaks, 0) AS match_rate
FROM (SELECT DISTINCT pathogen_keyword FROM pathogen_mapping)
LEFT JOIN pathogen_outbreaks USING (pathogen_keyword)
LEFT JOIN (
    SELECT outbreak_id, pathogen_keyword, min(days_to_recall) AS days FROM candidates GROUP BY ALL
) USING (outbreak_id, pathogen_keyword)
GROUP BY pathogen_keyword
