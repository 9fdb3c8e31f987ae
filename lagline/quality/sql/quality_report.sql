-- uses: rule_checks
SELECT model, column_name, rule,
       if(rule = 'not_null', count(fails), count(DISTINCT value)) AS failures,
       count(fails) AS failing_rows,
       count(fails) = 0 AS passed
FROM (
    VALUES ('stage_recalls', 'recall_number', 'unique'),
           ('stage_recalls', 'recall_number', 'not_null'),
           ('stage_recalls', 'recall_initiation_date', 'not_null'),
           ('stage_recalls', 'recalling_firm', 'not_null'),
           ('stage_recalls', 'classification', 'accepted_values'),
           ('stage_outbreaks', 'outbreak_id', 'unique'),
           ('stage_outbreaks', 'outbreak_id', 'not_null'),
           ('stage_outbreaks', 'outbreak_date', 'not_null'),
           ('stage_outbreaks', 'pathogen_raw', 'not_null')
) AS rules (model, column_name, rule)
LEFT JOIN (SELECT * FROM rule_checks WHERE fails) USING (model, column_name, rule)
GROUP BY model, column_name, rule
