-- doubles: value
SELECT mart, metric,
       (row_number() OVER (PARTITION BY mart, metric ORDER BY value DESC, name, entity_id))::INT
           AS position,
       entity_id, name, value
FROM mart_figures WHERE mart IN ('client', 'advisor', 'scheme', 'amc')
QUALIFY position <= 10
