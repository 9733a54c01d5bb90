-- doubles: units_held, latest_nav, market_value, cost_value, gain_loss
WITH grid AS (
    SELECT * FROM (SELECT DISTINCT client_id, scheme_id FROM position_ledger)
    JOIN silver_nav_history USING (scheme_id)
), visible AS (
    SELECT ledger.* FROM position_ledger AS ledger
    JOIN silver_nav_history AS price ON price.scheme_id = ledger.scheme_id AND nav_date = event_date
), held AS (
    SELECT grid.*, coalesce(cum_units, 0) AS units_held, coalesce(cum_cost, 0) AS cost_value
    FROM grid ASOF LEFT JOIN visible
        ON grid.client_id = visible.client_id AND grid.scheme_id = visible.scheme_id
        AND nav_date >= event_date
)
SELECT row_number() OVER (ORDER BY client_id NULLS FIRST, scheme_id, nav_date) AS aum_key,
       client_key, advisor_key, scheme_key, strftime(nav_date, '%Y%m%d')::INT AS date_key,
       units_held, nav AS latest_nav, units_held * nav AS market_value, cost_value,
       units_held * nav - cost_value AS gain_loss
FROM held
LEFT JOIN dim_client USING (client_id)
LEFT JOIN dim_advisor USING (advisor_id)
LEFT JOIN dim_scheme USING (scheme_id)
