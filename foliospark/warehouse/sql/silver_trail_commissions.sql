SELECT * FROM trail_commissions WHERE trail_commission_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trail_commission_id
    ORDER BY received_at DESC, advisor_id, scheme_id, commission_month, commission_amount) = 1
