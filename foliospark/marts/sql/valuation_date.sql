SELECT full_date FROM dim_time WHERE date_key = (SELECT max(date_key) FROM latest_holdings)
