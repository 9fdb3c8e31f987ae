-- uses: stage_outbreaks
SELECT outbreak_id, outbreak_date, pathogen_raw, pathogen_mapping.*
FROM stage_outbreaks
JOIN pathogen_mapping ON strpos(lower(pathogen_raw), lower(pathogen_keyword)) > 0
