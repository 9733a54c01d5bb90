SELECT 'advisors' AS table_name, 10 AS column_count, count(*) AS row_count FROM advisors
UNION ALL SELECT 'investors', 16, count(*) FROM investors
UNION ALL SELECT 'schemes', 9, count(*) FROM schemes
UNION ALL SELECT 'folios', 5, count(*) FROM folios
UNION ALL SELECT 'purchases', 9, count(*) FROM purchases
UNION ALL SELECT 'redemptions', 8, count(*) FROM redemptions
UNION ALL SELECT 'sip_registrations', 8, count(*) FROM sip_registrations
UNION ALL SELECT 'sip_installments', 7, count(*) FROM sip_installments
UNION ALL SELECT 'nav_history', 4, count(*) FROM nav_history
UNION ALL SELECT 'brokerage', 7, count(*) FROM brokerage
UNION ALL SELECT 'trail_commissions', 6, count(*) FROM trail_commissions
