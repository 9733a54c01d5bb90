-- doubles: amount, due_low, due_high, paid_amount
SELECT transaction_id, amount, round(amount * 0.005, 2) AS due_low,
       round(amount * 0.02, 2) AS due_high, count(brokerage_id) AS commission_count,
       coalesce(sum(commission_amount), 0) AS paid_amount,
       CASE WHEN amount IS NULL THEN 'no_purchase'
            WHEN commission_count = 0 THEN 'unpaid'
            WHEN commission_count > 1 THEN 'repeated'
            WHEN paid_amount NOT BETWEEN due_low AND due_high THEN 'out_of_range'
            ELSE 'ok' END AS outcome
FROM silver_purchases FULL JOIN silver_brokerage USING (transaction_id)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id, amount
