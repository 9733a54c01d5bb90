-- doubles: installment_amount, units, nav
SELECT row_number() OVER (ORDER BY sip_installment_id) AS sip_installment_key, sip_id, client_key,
       advisor_key, scheme_key, strftime(installment_date, '%Y%m%d')::INT AS date_key,
       installment_amount, units, nav
FROM silver_installments
LEFT JOIN silver_registrations USING (sip_id)
LEFT JOIN folio_owners USING (folio_id)
LEFT JOIN dim_scheme USING (scheme_id)
