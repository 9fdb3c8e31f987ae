-- uses: tag_outbreaks, tag_recalls
WITH shifts AS (
    SELECT unnest(generate_series(-2, 2)) AS shift_years
), moved AS (
    SELECT *, (outbreak_date + to_years(shift_years::INTEGER))::DATE AS moved_date
    FROM tag_outbreaks, shifts
), lags AS (
    SELECT shift_years, outbreak_id, min(recall_initiation_date - moved_date) AS days
    FROM moved JOIN tag_recalls USING (pathogen_keyword, fda_keyword)
    WHERE recall_initiation_date BETWEEN moved_date AND moved_date + 180
    GROUP BY ALL
)
SELECT shift_years,
       (SELECT count(DISTINCT outbreak_id) FROM tag_outbreaks WHERE outbreak_date IS NOT NULL)
           AS eligible_outbreaks,
       count(days) AS matched_outbreaks, avg(days) AS avg_days_to_recall,
       quantile_cont(days, 0.5) AS median_days_to_recall,
       count(days) / (SELECT nullif(count(DISTINCT outbreak_id), 0) FROM tag_outbreaks
                      WHERE outbreak_date IS NOT NULL) AS match_rate
FROM shifts LEFT JOIN lags USING (shift_years)
GROUP BY shift_years
