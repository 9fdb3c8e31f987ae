-- uses: match_first_recall
SELECT pathogen_category, outbreak_year, n AS matched_outbreaks,
       lags[(50 * n + 99) // 100] AS p50_days,
       lags[(90 * n + 99) // 100] AS p90_days,
       lags[(99 * n + 99) // 100] AS p99_days
FROM (
    SELECT pathogen_category, outbreak_year, count(*) AS n, list_sort(list(days_to_recall)) AS lags
    FROM match_first_recall
    GROUP BY ALL
)
