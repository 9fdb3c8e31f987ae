-- uses: pathogen_month_panel
WITH judged AS (
    SELECT *,
           sum(recalls) OVER (PARTITION BY pathogen_keyword ORDER BY month_start
                              ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)::BIGINT AS following_recalls
    FROM pathogen_month_panel
)
SELECT judged.pathogen_keyword, judged.month_start, judged.outbreaks,
       avg(past.outbreaks) AS baseline_mean, stddev_samp(past.outbreaks) AS baseline_stddev,
       following_recalls
FROM judged
CROSS JOIN unnest([11, 12, 13, 23, 24, 25, 35, 36, 37, 47, 48, 49, 59, 60, 61]) AS ages (age)
JOIN pathogen_month_panel AS past
  ON past.pathogen_keyword = judged.pathogen_keyword
 AND past.month_start = judged.month_start - to_months(age)
GROUP BY judged.pathogen_keyword, judged.month_start, judged.outbreaks, following_recalls
HAVING count(*) = 15 AND judged.outbreaks >= 3
   AND judged.outbreaks > baseline_mean + 2 * baseline_stddev + 1e-9
