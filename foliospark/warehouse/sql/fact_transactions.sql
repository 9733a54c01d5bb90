-- doubles: amount, units, nav
SELECT row_number() OVER (ORDER BY transaction_id) AS transaction_key, transaction_id, client_key,
       advisor_key, scheme_key, strftime(transaction_date, '%Y%m%d')::INT AS date_key, folio_id,
       transaction_type, amount, units, nav
FROM silver_purchases LEFT JOIN folio_owners USING (folio_id) LEFT JOIN dim_scheme USING (scheme_id)
