SELECT (floor(floor(gain_percent) / 5) * 5)::BIGINT AS bin_start, count(*) AS client_count
FROM mart_client_portfolio_summary GROUP BY ALL
