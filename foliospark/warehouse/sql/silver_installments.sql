-- doubles: installment_amount, units, nav
SELECT * EXCLUDE (received_at) FROM sip_installments WHERE sip_installment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sip_installment_id
    ORDER BY received_at DESC, sip_id, installment_date, installment_amount, units, nav) = 1
    AND installment_amount > 0 AND units > 0
