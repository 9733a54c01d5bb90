-- doubles: due_amount, expected_units, paid_amount
WITH steps AS (
    SELECT *, unnest(range((DATE '2026-06-30' - start_date) // 30 + 1))::INT AS step
    FROM silver_registrations
    WHERE status = 'ACTIVE' AND sip_amount > 0 AND start_date <= DATE '2026-06-30'
), dues AS (
    SELECT *, start_date + 30 * step AS due_date FROM steps
)
SELECT dues.sip_id, step + 1 AS installment_no, due_date, sip_amount AS due_amount,
       CASE WHEN price.nav > 0 THEN round(
           ((sip_amount * 100)::HUGEINT * 10000000 // (price.nav * 10000)::HUGEINT)::DECIMAL(30)
           * 0.00001, 4) END AS expected_units,
       coalesce(sum(installment_amount), 0) AS paid_amount,
       CASE WHEN paid_amount = 0 THEN 'missed' WHEN paid_amount < sip_amount THEN 'short'
            ELSE 'paid' END AS outcome
FROM dues
LEFT JOIN silver_nav_history AS price ON price.scheme_id = dues.scheme_id AND nav_date = due_date
LEFT JOIN silver_installments AS payment
    ON payment.sip_id = dues.sip_id AND installment_date BETWEEN due_date AND due_date + 29
GROUP BY dues.sip_id, step, due_date, sip_amount, price.nav
