-- doubles: redeemed_amount, redeemed_units, nav
SELECT row_number() OVER (ORDER BY redemption_id) AS redemption_key, redemption_id, client_key,
       advisor_key, scheme_key, strftime(redemption_date, '%Y%m%d')::INT AS date_key,
       redeemed_amount, redeemed_units, nav
FROM silver_redemptions
LEFT JOIN folio_owners USING (folio_id)
LEFT JOIN dim_scheme USING (scheme_id)
