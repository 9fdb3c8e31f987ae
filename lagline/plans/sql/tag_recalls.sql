-- uses: recall_mentions
SELECT recall_number, recall_initiation_date, classification,
       pathogen_keyword, fda_keyword, pathogen_category
FROM recall_mentions
