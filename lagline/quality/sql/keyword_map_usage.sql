-- uses: tag_outbreaks, tag_recalls, candidates
SELECT *,
       (SELECT count(*) FROM tag_outbreaks AS t
        WHERE t.pathogen_keyword = m.pathogen_keyword AND t.fda_keyword = m.fda_keyword)
           AS outbreaks,
       (SELECT count(*) FROM tag_recalls AS t
        WHERE t.pathogen_keyword = m.pathogen_keyword AND t.fda_keyword = m.fda_keyword)
           AS recalls,
       (SELECT count(*) FROM candidates AS t
        WHERE t.pathogen_keyword = m.pathogen_keyword AND t.fda_keyword = m.fda_keyword
          AND preference = 1) AS matches
FROM pathogen_mapping AS m
