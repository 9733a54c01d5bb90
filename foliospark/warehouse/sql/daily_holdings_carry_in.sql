-- doubles: nav, units_held, cost_value, market_value, gain_loss
WITH ledger AS (
    SELECT *, coalesce(event_date, DATE '0001-01-01') AS since
    FROM position_ledger WHERE client_id IS NOT NULL
), grid AS (
    SELECT * FROM (SELECT DISTINCT client_id, scheme_id FROM ledger)
    JOIN silver_nav_history USING (scheme_id)
)
SELECT grid.client_id, grid.scheme_id, nav_date, nav, cum_units AS units_held,
       cum_cost AS cost_value, cum_units * nav AS market_value,
       cum_units * nav - cum_cost AS gain_loss
FROM grid ASOF JOIN ledger
    ON grid.client_id = ledger.client_id AND grid.scheme_id = ledger.scheme_id AND nav_date >= since
