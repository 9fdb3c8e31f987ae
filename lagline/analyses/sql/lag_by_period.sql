-- uses: match_first_recall
SELECT if(outbreak_year < 2011, 'before', 'after') AS period, count(*) AS matched_outbreaks,
       avg(days_to_recall) AS avg_days_to_recall, stddev_samp(days_to_recall) AS stddev_days
FROM match_first_recall
GROUP BY ALL
