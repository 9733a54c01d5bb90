SELECT * FROM fact_portfolio_aum WHERE date_key = (SELECT max(date_key) FROM fact_portfolio_aum)
