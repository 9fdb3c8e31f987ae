-- uses: stage_outbreaks, stage_recalls, tag_outbreaks, candidates
SELECT outbreak_date, state, pathogen_raw, count(*) AS outbreaks,
       sum(illnesses)::BIGINT AS total_illnesses
FROM stage_outbreaks
SEMI JOIN tag_outbreaks USING (outbreak_id)
ANTI JOIN candidates USING (outbreak_id)
WHERE outbreak_date + 180 < (SELECT max(recall_initiation_date) FROM stage_recalls)
GROUP BY ALL
