-- uses: stage_recalls, stage_outbreaks, match_first_recall
-- uses: mart_lag_by_pathogen, mart_lag_by_year, mart_lag_by_food_category, mart_recall_severity
SELECT 'raw' AS layer, 'pathogen_mapping' AS model, count(*) AS row_count,
       NULL::BIGINT AS matched_outbreaks
FROM pathogen_mapping
UNION ALL
SELECT 'bronze', 'stage_recalls', count(*), NULL FROM stage_recalls
UNION ALL
SELECT 'bronze', 'stage_outbreaks', count(*), NULL FROM stage_outbreaks
UNION ALL
SELECT 'silver', 'match_first_recall', count(*), count(*) FROM match_first_recall
UNION ALL
SELECT 'gold', 'mart_lag_by_pathogen', count(*), ifnull(sum(matched_outbreaks), 0)::BIGINT
FROM mart_lag_by_pathogen
UNION ALL
SELECT 'gold', 'mart_lag_by_year', count(*), ifnull(sum(matched_outbreaks), 0)::BIGINT
FROM mart_lag_by_year
UNION ALL
SELECT 'gold', 'mart_lag_by_food_category', count(*), ifnull(sum(matched_outbreaks), 0)::BIGINT
FROM mart_lag_by_food_category
UNION ALL
SELECT 'gold', 'mart_recall_severity', count(*), ifnull(sum(matched_outbreaks), 0)::BIGINT
FROM mart_recall_severity
