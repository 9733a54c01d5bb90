-- doubles: redeemed_units, nav, redeemed_amount
SELECT * EXCLUDE (received_at) FROM redemptions WHERE redemption_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY redemption_id
    ORDER BY received_at DESC, folio_id, scheme_id, redemption_date, redeemed_units, nav,
             redeemed_amount) = 1
    AND redeemed_units > 0 AND redeemed_amount > 0
