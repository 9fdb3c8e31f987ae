-- uses: pathogen_recalls
-- The exact counts that the firm sketches estimate.
SELECT pathogen_keyword, recall_year, count(*) AS recalls,
       count(DISTINCT nullif(recalling_firm, '')) AS firms_in_year,
       (SELECT count(DISTINCT nullif(earlier.recalling_firm, ''))
        FROM pathogen_recalls AS earlier
        WHERE earlier.pathogen_keyword = years.pathogen_keyword
          AND earlier.recall_year <= years.recall_year) AS firms_to_date
FROM pathogen_recalls AS years
WHERE recall_year IS NOT NULL
GROUP BY pathogen_keyword, recall_year
