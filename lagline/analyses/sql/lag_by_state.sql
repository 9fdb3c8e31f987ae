-- uses: stage_outbreaks, match_first_recall
SELECT stage_outbreaks.state, count(*) AS outbreaks, count(days_to_recall) AS matched_outbreaks,
       avg(days_to_recall) AS avg_days_to_recall,
       quantile_cont(days_to_recall, 0.5) AS median_days_to_recall,
       matched_outbreaks / outbreaks AS match_rate
FROM stage_outbreaks
LEFT JOIN match_first_recall USING (outbreak_id)
GROUP BY stage_outbreaks.state
