WITH counts (table_name, keyed, distinct_keys, rows_out) AS (
    SELECT 'advisors', count(advisor_id), count(DISTINCT advisor_id),
           (SELECT count(*) FROM silver_advisors) FROM advisors
    UNION ALL SELECT 'investors', count(client_id), count(DISTINCT client_id),
           (SELECT count(*) FROM silver_investors) FROM investors
    UNION ALL SELECT 'schemes', count(scheme_id), count(DISTINCT scheme_id),
           (SELECT count(*) FROM silver_schemes) FROM schemes
    UNION ALL SELECT 'folios', count(folio_id), count(DISTINCT folio_id),
           (SELECT count(*) FROM silver_folios) FROM folios
    UNION ALL SELECT 'purchases', count(transaction_id), count(DISTINCT transaction_id),
           (SELECT count(*) FROM silver_purchases) FROM purchases
    UNION ALL SELECT 'redemptions', count(redemption_id), count(DISTINCT redemption_id),
           (SELECT count(*) FROM silver_redemptions) FROM redemptions
    UNION ALL SELECT 'sip_registrations', count(sip_id), count(DISTINCT sip_id),
           (SELECT count(*) FROM silver_registrations) FROM sip_registrations
    UNION ALL SELECT 'sip_installments', count(sip_installment_id),
           count(DISTINCT sip_installment_id),
           (SELECT count(*) FROM silver_installments) FROM sip_installments
    UNION ALL SELECT 'nav_history', count(*), count(DISTINCT (scheme_id, nav_date)),
           (SELECT count(*) FROM silver_nav_history)
           FROM nav_history WHERE scheme_id IS NOT NULL AND nav_date IS NOT NULL
    UNION ALL SELECT 'brokerage', count(brokerage_id), count(DISTINCT brokerage_id),
           (SELECT count(*) FROM silver_brokerage) FROM brokerage
    UNION ALL SELECT 'trail_commissions', count(trail_commission_id),
           count(DISTINCT trail_commission_id),
           (SELECT count(*) FROM silver_trail_commissions) FROM trail_commissions
)
SELECT table_name, row_count AS rows_in, row_count - keyed AS null_key_rows,
       keyed - distinct_keys AS repeated_rows, distinct_keys - rows_out AS rule_rows, rows_out
FROM raw_load JOIN counts USING (table_name)
