-- uses: rule_checks
SELECT model, column_name, rule, value, count(*) AS failing_rows
FROM rule_checks
WHERE fails
GROUP BY ALL
