SELECT * EXCLUDE (succeeded_at), lag(loaded_rows) OVER earlier AS previous_loaded_rows,
       max(succeeded_at) OVER earlier AS last_success_at
FROM (
    SELECT source_file, retrieved_at::DATE AS run_day, count(*) AS attempts,
           count(*) FILTER (errors > 0) AS failures,
           coalesce(sum(processed_rows) FILTER ((errors > 0) IS NOT TRUE), 0)::BIGINT AS loaded_rows,
           max(retrieved_at) FILTER ((errors > 0) IS NOT TRUE) AS succeeded_at
    FROM retrieveinfo
    WHERE retrieved_at IS NOT NULL
    GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY source_file ORDER BY run_day)
