SELECT table_name,
       CASE WHEN table_name = 'advisors' THEN 'advisor'
            WHEN table_name = 'investors' THEN 'client'
            WHEN table_name = 'schemes' THEN 'scheme'
            WHEN table_name IN ('folios', 'purchases', 'redemptions') THEN 'transaction'
            WHEN table_name IN ('sip_registrations', 'sip_installments') THEN 'sip'
            ELSE 'revenue' END || '_management' AS source_system,
       row_count, column_count + 2 AS column_count, least(row_count, 1) AS ingest_times
FROM raw_load
