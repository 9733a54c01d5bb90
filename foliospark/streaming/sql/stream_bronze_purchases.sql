-- doubles: amount
SELECT received_at::DATE AS received_date, count(*) AS row_count,
       count(*) - count(transaction_id) AS null_key_rows,
       count(*) FILTER (received_at::DATE - transaction_date > 1) AS late_rows,
       coalesce(sum(amount), 0) AS amount
FROM purchases GROUP BY 1
