-- doubles: amount, units, nav
SELECT * EXCLUDE (received_at)
FROM (
    SELECT * REPLACE (trim(transaction_type, ' ') AS transaction_type)
    FROM purchases WHERE transaction_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC, folio_id, scheme_id, transaction_date, transaction_type, amount,
             units, nav) = 1
    AND amount > 0 AND units > 0 AND nav > 0
