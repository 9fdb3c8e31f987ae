-- uses: stage_outbreaks, tag_outbreaks
-- Each staged outbreak once per pathogen that it names.
SELECT *
FROM stage_outbreaks
JOIN (SELECT DISTINCT outbreak_id, pathogen_keyword FROM tag_outbreaks) USING (outbreak_id)
