-- doubles: brokerage_amount, trail_commission, total_revenue
SELECT advisor_id, advisor_name, month, year,
       sum(if(commission_type = 'BROKERAGE', commission_amount, 0)) AS brokerage_amount,
       sum(if(commission_type = 'TRAIL', commission_amount, 0)) AS trail_commission,
       sum(commission_amount) AS total_revenue
FROM fact_commissions LEFT JOIN dim_time USING (date_key) LEFT JOIN dim_advisor USING (advisor_key)
GROUP BY ALL
