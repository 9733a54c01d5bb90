-- doubles: value
WITH boards (board, mart, metric, direction) AS (VALUES
    ('advisor_aum', 'advisor', 'total_aum', -1),
    ('advisor_revenue', 'advisor', 'total_revenue', -1),
    ('advisor_sips', 'advisor', 'active_sip_count', -1),
    ('scheme_aum', 'scheme', 'total_aum', -1),
    ('scheme_best', 'scheme', 'average_return', -1),
    ('scheme_worst', 'scheme', 'average_return', 1)
)
SELECT board,
       (row_number() OVER (PARTITION BY board ORDER BY direction * value, name, entity_id))::INT
           AS position,
       entity_id, name, value
FROM boards JOIN mart_figures USING (mart, metric)
QUALIFY position <= 10
