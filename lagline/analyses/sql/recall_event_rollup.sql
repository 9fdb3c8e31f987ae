-- uses: typed_recalls
SELECT event_id, count(*) AS row_count, count(DISTINCT recall_number) AS recalls,
       first(recalling_firm ORDER BY firm_rows DESC, recalling_firm) AS recalling_firm,
       min(recall_initiation_day) AS first_initiation_date, max(report_day) AS last_report_date,
       min(classification) FILTER (classification IN ('Class I', 'Class II', 'Class III'))
           AS worst_classification
FROM (
    SELECT *, count(recalling_firm) OVER (PARTITION BY event_id, recalling_firm) AS firm_rows
    FROM typed_recalls
    WHERE event_id <> ''
)
GROUP BY event_id
