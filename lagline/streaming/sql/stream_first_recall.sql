-- uses: match_first_recall
SELECT * EXCLUDE (outbreak_id) FROM match_first_recall
