WITH uses (table_name, column_name, id) AS (
    SELECT 'investors', 'advisor_id', advisor_id FROM silver_investors
    UNION ALL SELECT 'folios', 'client_id', client_id FROM silver_folios
    UNION ALL SELECT 'nav_history', 'scheme_id', scheme_id FROM silver_nav_history
    UNION ALL SELECT 'purchases', 'folio_id', folio_id FROM silver_purchases
    UNION ALL SELECT 'purchases', 'scheme_id', scheme_id FROM silver_purchases
    UNION ALL SELECT 'redemptions', 'folio_id', folio_id FROM silver_redemptions
    UNION ALL SELECT 'redemptions', 'scheme_id', scheme_id FROM silver_redemptions
    UNION ALL SELECT 'sip_registrations', 'folio_id', folio_id FROM silver_registrations
    UNION ALL SELECT 'sip_registrations', 'scheme_id', scheme_id FROM silver_registrations
    UNION ALL SELECT 'sip_installments', 'sip_id', sip_id FROM silver_installments
    UNION ALL SELECT 'brokerage', 'transaction_id', transaction_id FROM silver_brokerage
    UNION ALL SELECT 'brokerage', 'advisor_id', advisor_id FROM silver_brokerage
    UNION ALL SELECT 'brokerage', 'scheme_id', scheme_id FROM silver_brokerage
    UNION ALL SELECT 'trail_commissions', 'advisor_id', advisor_id FROM silver_trail_commissions
    UNION ALL SELECT 'trail_commissions', 'scheme_id', scheme_id FROM silver_trail_commissions
), parents (parent_column, parent_id) AS (
    SELECT 'advisor_id', advisor_id FROM silver_advisors
    UNION ALL SELECT 'client_id', client_id FROM silver_investors
    UNION ALL SELECT 'scheme_id', scheme_id FROM silver_schemes
    UNION ALL SELECT 'folio_id', folio_id FROM silver_folios
    UNION ALL SELECT 'sip_id', sip_id FROM silver_registrations
    UNION ALL SELECT 'transaction_id', transaction_id FROM silver_purchases
), expected AS (
    SELECT table_name, unnest(column_names) AS column_name FROM (VALUES
        ('investors', ['advisor_id']), ('folios', ['client_id']), ('nav_history', ['scheme_id']),
        ('purchases', ['folio_id', 'scheme_id']), ('redemptions', ['folio_id', 'scheme_id']),
        ('sip_registrations', ['folio_id', 'scheme_id']), ('sip_installments', ['sip_id']),
        ('brokerage', ['transaction_id', 'advisor_id', 'scheme_id']),
        ('trail_commissions', ['advisor_id', 'scheme_id'])) AS listed (table_name, column_names)
)
SELECT table_name, column_name, count(uses.table_name) AS row_count,
       row_count - count(id) AS null_rows,
       count(id) FILTER (parent_id IS NULL) AS dangling_rows,
       count(DISTINCT id) FILTER (parent_id IS NULL) AS dangling_values
FROM expected
LEFT JOIN uses USING (table_name, column_name)
LEFT JOIN parents ON column_name = parent_column AND id = parent_id
GROUP BY table_name, column_name
