-- doubles: total_aum
WITH books AS (
    SELECT advisor_name, round(sum(market_value), 2) AS total_aum
    FROM fact_portfolio_aum JOIN dim_advisor USING (advisor_key)
    WHERE date_key = (SELECT max(date_key) FROM fact_portfolio_aum JOIN dim_time USING (date_key))
    GROUP BY advisor_name
)
SELECT (row_number() OVER (ORDER BY total_aum DESC, advisor_name))::INT AS position, * FROM books
QUALIFY position <= 10
