-- uses: pathogen_month_panel
SELECT * REPLACE (
    CASE WHEN isnan(correlation) THEN NULL WHEN abs(correlation) < 1e-9 THEN 0 ELSE correlation END
        AS correlation)
FROM (
    SELECT earlier.pathogen_keyword, lead_months, count(later.recalls) AS month_pairs,
           corr(earlier.outbreaks, later.recalls) AS correlation
    FROM (SELECT *, unnest(generate_series(0, 6)) AS lead_months FROM pathogen_month_panel) AS earlier
    LEFT JOIN pathogen_month_panel AS later
      ON later.pathogen_keyword = earlier.pathogen_keyword
     AND later.month_start = earlier.month_start + to_months(lead_months::INTEGER)
    GROUP BY ALL
)
