SELECT report_day, coalesce(reports, 0) AS report_count, total_transactions AS reported_transactions,
       flagged_transactions AS reported_flagged, total_amount AS reported_amount,
       coalesce(moves, 0) AS actual_transactions, coalesce(flagged, 0) AS actual_flagged,
       coalesce(moved, 0) AS actual_amount
FROM (
    SELECT *, created_at::DATE AS report_day, count(*) OVER (PARTITION BY created_at::DATE) AS reports
    FROM clean_reports
    WHERE lower(report_type) = 'daily' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY created_at::DATE ORDER BY id DESC NULLS LAST) = 1
)
FULL JOIN (
    SELECT TransactionTimestamp::DATE AS report_day, count(*) AS moves, sum(TransactionAmount) AS moved,
           count(*) FILTER (ExceedsTransactionThreshold OR ExceedsCardLimit) AS flagged
    FROM final_transactions
    GROUP BY report_day
) USING (report_day)
