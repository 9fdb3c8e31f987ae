-- uses: stage_outbreaks, tag_outbreaks, match_first_recall
SELECT outbreak_year, outcome, count(*) AS outbreaks, sum(illnesses)::BIGINT AS total_illnesses,
       count(*) / sum(count(*)) OVER (PARTITION BY outbreak_year) AS share_of_year
FROM (
    SELECT *,
           CASE WHEN outbreak_date IS NULL THEN 'no_date'
                WHEN outbreak_id NOT IN (SELECT outbreak_id FROM tag_outbreaks)
                    THEN 'unmapped_pathogen'
                WHEN outbreak_id NOT IN (SELECT outbreak_id FROM match_first_recall)
                    THEN 'no_recall'
                ELSE 'matched' END AS outcome
    FROM stage_outbreaks
)
GROUP BY outbreak_year, outcome
