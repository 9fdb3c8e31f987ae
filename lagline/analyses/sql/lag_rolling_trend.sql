-- uses: match_first_recall
SELECT pathogen_category, month_start,
       count(*) FILTER (outbreak_date = month_start) AS month_outbreaks,
       count(*) AS window_outbreaks, avg(days_to_recall) AS window_avg_days,
       quantile_cont(days_to_recall, 0.5) AS window_median_days
FROM (SELECT DISTINCT pathogen_category, outbreak_date AS month_start FROM match_first_recall)
JOIN match_first_recall USING (pathogen_category)
WHERE date_diff('month', outbreak_date, month_start) BETWEEN 0 AND 11
GROUP BY ALL
