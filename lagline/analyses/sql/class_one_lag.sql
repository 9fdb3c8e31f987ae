-- uses: match_first_recall
SELECT pathogen_category, count(*) AS matched_outbreaks, avg(days_to_recall) AS avg_days_to_recall
FROM match_first_recall
WHERE is_high_severity
GROUP BY ALL
