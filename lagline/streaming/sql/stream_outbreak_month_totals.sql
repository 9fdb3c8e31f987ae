-- uses: pathogen_outbreaks
SELECT outbreak_date, pathogen_keyword, state, count(*) AS outbreaks,
       sum(COLUMNS('^(illnesses|hospitalizations|deaths)$'))::BIGINT AS 'total_\1'
FROM pathogen_outbreaks
WHERE outbreak_date IS NOT NULL
GROUP BY ALL
