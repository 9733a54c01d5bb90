-- doubles: commission_amount
WITH paid (commission_type, id, advisor_id, scheme_id, paid_on, commission_amount) AS (
    SELECT 'BROKERAGE', brokerage_id, advisor_id, scheme_id, commission_date, commission_amount
    FROM silver_brokerage
    UNION ALL
    SELECT 'TRAIL', trail_commission_id, advisor_id, scheme_id, commission_month, commission_amount
    FROM silver_trail_commissions
)
SELECT row_number() OVER (ORDER BY commission_type, id) AS commission_key, advisor_key, scheme_key,
       strftime(paid_on, '%Y%m%d')::INT AS date_key, commission_type, commission_amount
FROM paid LEFT JOIN dim_advisor USING (advisor_id) LEFT JOIN dim_scheme USING (scheme_id)
