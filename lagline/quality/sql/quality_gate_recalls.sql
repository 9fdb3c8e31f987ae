-- uses: stage_recalls
SELECT recall_number, recall_initiation_date, classification, recalling_firm,
       concat_ws(',',
           if(recall_number IS NULL, 'number_null', NULL),
           if(count(recall_number) OVER (PARTITION BY recall_number) > 1, 'number_repeated', NULL),
           if(recall_initiation_date IS NULL, 'date_null', NULL),
           if(classification NOT IN ('Class I', 'Class II', 'Class III'),
              'class_not_accepted', NULL),
           if(recalling_firm IS NULL, 'firm_null', NULL)
       ) AS failed_rules
FROM stage_recalls
QUALIFY failed_rules <> ''
