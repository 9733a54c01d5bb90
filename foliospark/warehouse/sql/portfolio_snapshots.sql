-- doubles: total_market_value, total_cost_value
WITH grid AS (
    SELECT client_id, DATE '2026-06-01' - unnest([0, 30, 60, 90, 120, 150]) AS snapshot_date
    FROM silver_investors
), held AS (
    SELECT client_id, snapshot_date, scheme_id, cum_units, cum_cost
    FROM grid JOIN position_ledger USING (client_id)
    WHERE scheme_id IS NOT NULL AND (event_date IS NULL OR event_date <= snapshot_date)
    QUALIFY row_number() OVER (
        PARTITION BY client_id, snapshot_date, scheme_id ORDER BY event_date DESC NULLS LAST) = 1
), priced AS (
    SELECT held.*, nav
    FROM held ASOF LEFT JOIN (SELECT * FROM silver_nav_history WHERE nav IS NOT NULL) AS price
        ON held.scheme_id = price.scheme_id AND snapshot_date >= nav_date
)
SELECT row_number() OVER (ORDER BY client_id, snapshot_date DESC) AS snapshot_id, client_id,
       snapshot_date, coalesce(sum(cum_units * nav), 0) AS total_market_value,
       coalesce(sum(cum_cost), 0) AS total_cost_value,
       count(*) FILTER (nav IS NULL AND cum_units <> 0) AS unpriced_holdings
FROM grid LEFT JOIN priced USING (client_id, snapshot_date)
GROUP BY client_id, snapshot_date
