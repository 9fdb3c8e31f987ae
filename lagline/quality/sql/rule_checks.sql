-- uses: stage_recalls, stage_outbreaks
-- Every staged row under every declared rule, and whether it fails.
SELECT *,
       CASE rule
           WHEN 'not_null' THEN value IS NULL
           WHEN 'unique' THEN count(value) OVER (PARTITION BY model, column_name, rule, value) > 1
           ELSE ifnull(value NOT IN ('Class I', 'Class II', 'Class III'), false)
       END AS fails
FROM (
    SELECT 'stage_recalls' AS model, unnest([
        {column_name: 'recall_number', rule: 'unique', value: recall_number},
        {column_name: 'recall_number', rule: 'not_null', value: recall_number},
        {column_name: 'recall_initiation_date', rule: 'not_null',
         value: recall_initiation_date::VARCHAR},
        {column_name: 'recalling_firm', rule: 'not_null', value: recalling_firm},
        {column_name: 'classification', rule: 'accepted_values', value: classification}
    ], recursive := true)
    FROM stage_recalls
    UNION ALL
    SELECT 'stage_outbreaks', unnest([
        {column_name: 'outbreak_id', rule: 'unique', value: outbreak_id::VARCHAR},
        {column_name: 'outbreak_id', rule: 'not_null', value: outbreak_id::VARCHAR},
        {column_name: 'outbreak_date', rule: 'not_null', value: outbreak_date::VARCHAR},
        {column_name: 'pathogen_raw', rule: 'not_null', value: pathogen_raw}
    ], recursive := true)
    FROM stage_outbreaks
)
