-- doubles: brokerage_amount, trail_commission, total_revenue
SELECT * FROM mart_revenue
