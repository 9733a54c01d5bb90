-- doubles: amount, units, nav
WITH arrivals AS (SELECT transaction_id, max(received_at) AS latest FROM purchases GROUP BY ALL)
SELECT purchase.*,
       CASE WHEN latest < DATE '2025-01-01' THEN 1 WHEN latest < DATE '2026-01-01' THEN 2
            WHEN latest < DATE '2026-04-01' THEN 3 ELSE 4 END AS delivery
FROM silver_purchases AS purchase JOIN arrivals USING (transaction_id)
