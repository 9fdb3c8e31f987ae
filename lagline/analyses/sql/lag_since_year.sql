-- uses: match_first_recall
SELECT 2018::BIGINT AS since_year,
       count(*) FILTER (outbreak_year >= 2018) AS matched_outbreaks,
       avg(days_to_recall) FILTER (outbreak_year >= 2018) AS avg_days_to_recall,
       count(*) FILTER (outbreak_year BETWEEN 2011 AND 2017) AS earlier_outbreaks,
       avg(days_to_recall) FILTER (outbreak_year BETWEEN 2011 AND 2017) AS earlier_avg_days,
       avg_days_to_recall / nullif(earlier_avg_days, 0) AS lag_ratio
FROM match_first_recall
