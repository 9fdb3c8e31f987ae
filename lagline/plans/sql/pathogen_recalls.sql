-- uses: recall_mentions
-- Each staged recall once per pathogen that it names.
SELECT DISTINCT * EXCLUDE (fda_keyword, pathogen_category) FROM recall_mentions
