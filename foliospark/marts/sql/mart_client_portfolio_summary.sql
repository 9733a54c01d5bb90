-- doubles: total_investment, current_value, gain_loss, gain_percent, total_units
WITH totals AS (
    SELECT client_key, sum(cost_value) AS cost, sum(market_value) AS worth,
           sum(units_held) AS units, count(DISTINCT scheme_key) FILTER (units_held > 0) AS active
    FROM latest_holdings GROUP BY client_key
)
SELECT client_id, client_name, advisor_name, cost AS total_investment, worth AS current_value,
       worth - cost AS gain_loss,
       CASE WHEN cost > 0 THEN round(
           (((worth - cost) * 100000000)::HUGEINT // (cost * 1000)::HUGEINT)::DECIMAL(30)
           * 0.001, 2) ELSE 0 END AS gain_percent,
       active AS active_scheme_count, units AS total_units,
       (SELECT full_date FROM valuation_date) AS last_updated_date
FROM totals LEFT JOIN dim_client USING (client_key) LEFT JOIN dim_advisor USING (advisor_id)
WHERE EXISTS (FROM valuation_date)
