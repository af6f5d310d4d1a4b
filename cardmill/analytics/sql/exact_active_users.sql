SELECT activity_day, count(*) FILTER (paid_at::DATE = activity_day) AS transaction_count,
       count(DISTINCT UserID) FILTER (paid_at::DATE = activity_day) AS daily_users,
       count(DISTINCT UserID) AS users_90_days
FROM (SELECT DISTINCT paid_at::DATE AS activity_day FROM completed_payments)
JOIN completed_payments ON paid_at::DATE BETWEEN activity_day - 89 AND activity_day
GROUP BY activity_day
