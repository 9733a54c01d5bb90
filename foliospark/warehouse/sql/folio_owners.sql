SELECT folio_id, client_key, advisor_key
FROM silver_folios LEFT JOIN dim_client USING (client_id) LEFT JOIN dim_advisor USING (advisor_id)
