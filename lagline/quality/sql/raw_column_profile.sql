WITH cells AS (
    -- One row of nulls that counts for nothing keeps the columns of an empty table in the result.
    SELECT 'raw_recalls' AS table_name, *
    FROM (SELECT 1 AS n, * EXCLUDE (ingested_at) FROM raw_recalls UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'raw_outbreaks', *
    FROM (SELECT 1 AS n, * EXCLUDE (ingested_at) FROM raw_outbreaks UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(value = '', n, 0))::BIGINT AS empty_count,
       count(value) AS distinct_count, max(length(value)) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, n))::BIGINT AS top_count
FROM (SELECT table_name, column_name, value, sum(n) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
