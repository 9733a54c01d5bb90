SELECT mart, metric, name, sum(value) AS value
FROM mart_figures WHERE name IS NOT NULL AND value IS NOT NULL GROUP BY ALL
