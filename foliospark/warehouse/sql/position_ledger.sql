-- doubles: units_delta, cost_delta, cum_units, cum_cost
SELECT client_id, scheme_id, event_date, sum(units) AS units_delta, sum(cost) AS cost_delta,
       sum(sum(units)) OVER so_far AS cum_units, sum(sum(cost)) OVER so_far AS cum_cost
FROM client_trades
GROUP BY client_id, scheme_id, event_date
WINDOW so_far AS (PARTITION BY client_id, scheme_id ORDER BY event_date NULLS FIRST)
