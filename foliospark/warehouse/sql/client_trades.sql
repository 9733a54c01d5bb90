WITH trades (kind, folio_id, scheme_id, event_date, units, cost) AS (
    SELECT 'purchase', folio_id, scheme_id, transaction_date, units, amount FROM silver_purchases
    UNION ALL
    SELECT 'installment', folio_id, scheme_id, installment_date, units, installment_amount
    FROM silver_installments LEFT JOIN silver_registrations USING (sip_id)
    UNION ALL
    SELECT 'redemption', folio_id, scheme_id, redemption_date, -redeemed_units, -redeemed_amount
    FROM silver_redemptions
)
SELECT client_id, trades.* FROM trades LEFT JOIN silver_folios USING (folio_id)
