SELECT threshold, count(*) FILTER (TransactionAmount > threshold) AS above_threshold,
       count(TransactionID) AS flagged_count, coalesce(sum(TransactionAmount), 0) AS flagged_amount,
       count(DISTINCT FromCardID) AS flagged_cards
FROM (SELECT unnest([1000, 5000, 10000, 15000, 25000, 50000, 100000])::BIGINT AS threshold)
LEFT JOIN final_transactions ON TransactionAmount > threshold OR ExceedsCardLimit
GROUP BY threshold
