-- uses: lag_summaries
SELECT outbreak_year, matched_outbreaks, avg_days_to_recall, median_days_to_recall,
       total_illnesses, total_hospitalizations,
       (sign(change) * ((20 * abs(change) + divisor) // (2 * divisor))) / 10
           AS yoy_change_in_avg_days
FROM (
    SELECT *,
           total_days * lag(matched_outbreaks) OVER years
               - lag(total_days) OVER years * matched_outbreaks AS change,
           matched_outbreaks * lag(matched_outbreaks) OVER years AS divisor
    FROM lag_summaries
    WHERE left_out = '0b10111'::INTEGER
    WINDOW years AS (ORDER BY outbreak_year)
)
