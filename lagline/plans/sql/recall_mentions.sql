-- uses: stage_recalls
-- Each staged recall with each map row that it names; `recall_row` tells repeated rows apart.
SELECT *
FROM (SELECT row_number() OVER () AS recall_row, * EXCLUDE (state) FROM stage_recalls)
JOIN pathogen_mapping ON strpos(lower(reason_for_recall), lower(fda_keyword)) > 0
