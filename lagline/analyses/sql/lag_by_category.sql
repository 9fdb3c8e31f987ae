-- uses: match_first_recall
SELECT pathogen_category, count(*) AS matched_outbreaks, avg(days_to_recall) AS avg_days_to_recall,
       avg_days_to_recall / nullif(min(avg(days_to_recall)) OVER (), 0) AS ratio_to_fastest
FROM match_first_recall
GROUP BY pathogen_category
