-- doubles: total_aum, total_investment, total_redemption, total_revenue
SELECT (SELECT count(*) FROM silver_investors) AS total_clients,
       (SELECT count(*) FROM silver_advisors WHERE status = 'ACTIVE') AS total_advisors,
       (SELECT coalesce(sum(market_value), 0) FROM latest_holdings) AS total_aum,
       (SELECT coalesce(sum(amount), 0) FROM silver_purchases) AS total_investment,
       (SELECT coalesce(sum(redeemed_amount), 0) FROM silver_redemptions) AS total_redemption,
       (SELECT coalesce(sum(commission_amount), 0) FROM fact_commissions) AS total_revenue,
       (SELECT count(*) FROM silver_registrations WHERE status = 'ACTIVE') AS active_sips,
       (SELECT count(*) FROM (SELECT DISTINCT scheme_key FROM latest_holdings WHERE units_held > 0))
           AS active_schemes,
       DATE '2026-08-01' AS dashboard_date
