-- doubles: units_held, cost_value
SELECT client_id, scheme_id, count(*) AS event_count, sum(units) AS units_held,
       sum(cost) AS cost_value, max(event_date) AS last_event_date
FROM client_trades GROUP BY ALL
