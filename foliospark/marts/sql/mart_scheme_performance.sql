-- doubles: total_aum, average_return, units_held, latest_nav
WITH totals AS (
    SELECT scheme_key, sum(cost_value) AS cost, sum(market_value) AS worth,
           sum(units_held) AS units, max(latest_nav) AS latest_nav,
           count(DISTINCT client_key) FILTER (units_held > 0) AS holders
    FROM latest_holdings GROUP BY scheme_key
)
SELECT scheme_id, scheme_name, amc_name, category_name, coalesce(holders, 0) AS investor_count,
       coalesce(worth, 0) AS total_aum,
       CASE WHEN cost > 0 AND worth IS NOT NULL THEN round(
           (((worth - cost) * 100000000)::HUGEINT // (cost * 1000)::HUGEINT)::DECIMAL(30)
           * 0.001, 2) ELSE 0 END AS average_return,
       coalesce(units, 0) AS units_held, latest_nav,
       (SELECT full_date FROM valuation_date) AS last_updated_date
FROM dim_scheme LEFT JOIN totals USING (scheme_key)
WHERE EXISTS (FROM valuation_date)
