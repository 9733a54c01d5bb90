-- doubles: redeemed_amount, redeemed_units
SELECT client_id, client_name, scheme_name, count(*) AS redemption_count,
       sum(redeemed_amount) AS redeemed_amount, sum(redeemed_units) AS redeemed_units,
       month AS redemption_month, year AS redemption_year
FROM fact_redemptions
LEFT JOIN dim_client USING (client_key)
LEFT JOIN dim_scheme USING (scheme_key)
LEFT JOIN dim_time USING (date_key)
GROUP BY ALL
