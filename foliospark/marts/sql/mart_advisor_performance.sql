-- doubles: total_aum, total_commission, total_revenue, average_client_aum
WITH books AS (
    SELECT advisor_key, sum(market_value) AS worth, count(DISTINCT client_key) AS clients
    FROM latest_holdings GROUP BY advisor_key
), earnings AS (
    SELECT advisor_key, sum(commission_amount) AS earned FROM fact_commissions GROUP BY advisor_key
), running AS (
    SELECT advisor_key, count(*) AS plans
    FROM silver_registrations JOIN folio_owners USING (folio_id)
    WHERE status = 'ACTIVE' GROUP BY advisor_key
)
SELECT advisor_id, advisor_name, coalesce(clients, 0) AS total_clients,
       coalesce(worth, 0) AS total_aum, coalesce(earned, 0) AS total_commission,
       coalesce(earned, 0) AS total_revenue,
       coalesce(round(
           ((worth * 100000000)::HUGEINT // (clients * 100000))::DECIMAL(30) * 0.001, 2), 0)
           AS average_client_aum,
       coalesce(plans, 0) AS active_sip_count,
       (SELECT full_date FROM valuation_date) AS last_updated_date
FROM dim_advisor
LEFT JOIN books USING (advisor_key)
LEFT JOIN earnings USING (advisor_key)
LEFT JOIN running USING (advisor_key)
WHERE EXISTS (FROM valuation_date)
