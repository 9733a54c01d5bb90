-- doubles: brokerage_amount, trail_commission, total_revenue
SELECT year, month, sum(brokerage_amount) AS brokerage_amount,
       sum(trail_commission) AS trail_commission, sum(total_revenue) AS total_revenue
FROM mart_revenue GROUP BY ALL
