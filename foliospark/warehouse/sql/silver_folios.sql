SELECT * FROM folios WHERE folio_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY folio_id ORDER BY received_at DESC, client_id, amc_id, opened_date) = 1
