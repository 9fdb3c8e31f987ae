-- uses: stage_recalls
WITH unmapped AS (
    SELECT lower(reason_for_recall) AS reason, count(*) OVER () AS unmapped_recalls
    FROM stage_recalls
    ANTI JOIN pathogen_mapping ON strpos(lower(reason_for_recall), lower(fda_keyword)) > 0
    WHERE reason_for_recall IS NOT NULL
)
SELECT word, count(*) AS estimated_recalls, unmapped_recalls
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(reason, '\pL+'))) AS word FROM unmapped)
WHERE length(word) >= 4
GROUP BY word, unmapped_recalls
HAVING 100 * count(*) >= unmapped_recalls
