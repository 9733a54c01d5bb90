-- doubles: sip_inflow, redemption_outflow, net_flow
WITH inflow AS (
    SELECT year, month, sum(installment_amount) AS paid
    FROM silver_installments JOIN dim_time ON full_date = installment_date GROUP BY ALL
)
SELECT coalesce(year, redemption_year) AS year, coalesce(month, redemption_month) AS month,
       coalesce(paid, 0) AS sip_inflow, coalesce(total_redeemed, 0) AS redemption_outflow,
       sip_inflow - redemption_outflow AS net_flow
FROM inflow FULL JOIN dash_redemption_trend ON year = redemption_year AND month = redemption_month
