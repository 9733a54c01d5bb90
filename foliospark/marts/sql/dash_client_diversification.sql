SELECT active_scheme_count, count(*) AS client_count FROM mart_client_portfolio_summary GROUP BY ALL
