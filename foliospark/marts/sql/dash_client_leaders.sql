-- doubles: value
WITH entries (board, direction, client_id, client_name, value) AS (
    SELECT 'value', -1, client_id, client_name, current_value::DECIMAL(30, 8)
    FROM mart_client_portfolio_summary
    UNION ALL
    SELECT unnest(['best_gain', 'worst_gain']), unnest([-1, 1]), client_id, client_name,
           gain_percent::DECIMAL(30, 8)
    FROM mart_client_portfolio_summary WHERE total_investment > 0
)
SELECT board,
       (row_number() OVER (
           PARTITION BY board ORDER BY direction * value, client_name, client_id))::INT AS position,
       client_id, client_name, value
FROM entries QUALIFY position <= 10
