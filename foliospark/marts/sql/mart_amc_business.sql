-- doubles: total_aum, average_return
WITH totals AS (
    SELECT amc_id, sum(cost_value) AS cost, sum(market_value) AS worth,
           count(DISTINCT client_key) FILTER (units_held > 0) AS holders,
           count(DISTINCT scheme_id) AS offered
    FROM dim_scheme LEFT JOIN latest_holdings USING (scheme_key) GROUP BY amc_id
)
SELECT amc_id, amc_name, coalesce(worth, 0) AS total_aum, coalesce(holders, 0) AS investor_count,
       coalesce(offered, 0) AS scheme_count,
       CASE WHEN cost > 0 AND worth IS NOT NULL THEN round(
           (((worth - cost) * 100000000)::HUGEINT // (cost * 1000)::HUGEINT)::DECIMAL(30)
           * 0.001, 2) ELSE 0 END AS average_return
FROM dim_amc LEFT JOIN totals USING (amc_id)
