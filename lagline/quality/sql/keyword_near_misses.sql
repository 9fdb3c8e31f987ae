-- uses: stage_recalls
WITH words AS (
    SELECT lower(reason_for_recall) AS reason,
           unnest(list_distinct(regexp_extract_all(reason, '\pL+'))) AS word
    FROM stage_recalls
), keywords AS (
    SELECT DISTINCT lower(fda_keyword) AS keyword
    FROM pathogen_mapping
    WHERE regexp_full_match(lower(fda_keyword), '\pL+')
), one_edit_apart AS (
    -- DuckDB's edit distance counts bytes, so the three kinds of edit are spelt out.
    SELECT DISTINCT keyword, word
    FROM (SELECT DISTINCT word FROM words), keywords, generate_series(1, length(keyword) + 1) AS s (i)
    WHERE word <> keyword
      AND (word[:i - 1] || word[i + 1:] = keyword
           OR keyword[:i - 1] || keyword[i + 1:] = word
           OR (word[:i - 1] = keyword[:i - 1] AND word[i + 1:] = keyword[i + 1:]))
)
SELECT keyword, word, count(*) AS recalls
FROM words JOIN one_edit_apart USING (word)
WHERE strpos(reason, keyword) = 0
GROUP BY ALL
