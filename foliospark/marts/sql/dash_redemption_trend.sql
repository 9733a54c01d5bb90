-- doubles: total_redeemed
SELECT year AS redemption_year, month AS redemption_month, sum(redeemed_amount) AS total_redeemed,
       count(*) AS redemption_events
FROM silver_redemptions LEFT JOIN dim_time ON full_date = redemption_date
GROUP BY ALL
