WITH totals (mart, row_count, total) AS (
    SELECT 'client', count(*), sum(current_value)::VARCHAR FROM mart_client_portfolio_summary
    UNION ALL SELECT 'advisor', count(*), sum(total_aum)::VARCHAR FROM mart_advisor_performance
    UNION ALL SELECT 'scheme', count(*), sum(total_aum)::VARCHAR FROM mart_scheme_performance
    UNION ALL SELECT 'revenue', count(*), sum(total_revenue)::VARCHAR FROM mart_revenue
    UNION ALL SELECT 'sip', count(*), sum(total_sip_amount)::VARCHAR FROM mart_sip_analytics
    UNION ALL SELECT 'redemption', count(*), sum(redeemed_amount)::VARCHAR
        FROM mart_redemption_analytics
    UNION ALL SELECT 'amc', count(*), sum(total_aum)::VARCHAR FROM mart_amc_business
    UNION ALL SELECT 'executive', count(*), sum(total_aum)::VARCHAR FROM mart_executive_dashboard
)
SELECT mart, row_count, coalesce(total::DOUBLE, 0) AS control_total FROM totals
