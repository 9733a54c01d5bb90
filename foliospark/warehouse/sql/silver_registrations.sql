SELECT * FROM (
    SELECT * REPLACE (trim(frequency, ' ') AS frequency, trim(status, ' ') AS status)
    FROM sip_registrations WHERE sip_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY sip_id
    ORDER BY received_at DESC, folio_id, scheme_id, sip_amount, start_date, frequency, status) = 1
