-- doubles: total_investment, current_value, gain_loss, gain_percent, total_units
SELECT row_number() OVER (ORDER BY current_value DESC, client_name, client_id) AS position, *
FROM mart_client_portfolio_summary
