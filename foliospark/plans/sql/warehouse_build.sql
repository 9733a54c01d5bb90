SELECT 'dim_time' AS table_name, count(*) AS row_count, max(date_key) AS max_key,
       0 AS unresolved_rows
FROM dim_time
UNION ALL SELECT 'dim_client', count(*), max(client_key), 0 FROM dim_client
UNION ALL SELECT 'dim_advisor', count(*), max(advisor_key), 0 FROM dim_advisor
UNION ALL SELECT 'dim_amc', count(*), max(amc_key), 0 FROM dim_amc
UNION ALL SELECT 'dim_scheme', count(*), max(scheme_key), 0 FROM dim_scheme
UNION ALL SELECT 'dim_goal', count(*), max(goal_key), 0 FROM dim_goal
UNION ALL SELECT 'fact_transactions', count(*), max(transaction_key),
    count(*) - count(client_key + advisor_key + scheme_key + date_key) FROM fact_transactions
UNION ALL SELECT 'fact_sip_installments', count(*), max(sip_installment_key),
    count(*) - count(client_key + advisor_key + scheme_key + date_key) FROM fact_sip_installments
UNION ALL SELECT 'fact_redemptions', count(*), max(redemption_key),
    count(*) - count(client_key + advisor_key + scheme_key + date_key) FROM fact_redemptions
UNION ALL SELECT 'fact_commissions', count(*), max(commission_key),
    count(*) - count(advisor_key + scheme_key + date_key) FROM fact_commissions
UNION ALL SELECT 'fact_portfolio_aum', count(*), max(aum_key),
    count(*) - count(client_key + advisor_key + scheme_key + date_key) FROM fact_portfolio_aum
