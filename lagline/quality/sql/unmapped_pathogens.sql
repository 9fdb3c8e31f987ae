-- uses: stage_outbreaks
SELECT pathogen, count(*) AS outbreaks, sum(illnesses)::BIGINT AS total_illnesses,
       min(outbreak_year) AS first_year, max(outbreak_year) AS last_year
FROM (
    SELECT DISTINCT outbreak_id, illnesses, outbreak_year,
           lower(trim(unnest(string_split(pathogen_raw, ';')), ' ')) AS pathogen
    FROM stage_outbreaks
)
ANTI JOIN pathogen_mapping ON strpos(pathogen, lower(pathogen_keyword)) > 0
WHERE pathogen <> ''
GROUP BY pathogen
