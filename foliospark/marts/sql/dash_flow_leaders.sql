-- doubles: value, detail
WITH totals (board, name, value, detail) AS (
    SELECT 'advisor_revenue', advisor_name, sum(total_revenue), NULL FROM mart_revenue GROUP BY 2
    UNION ALL
    SELECT 'scheme_sip_inflow', scheme_name, sum(total_sip_amount),
           sum(installment_count)::DECIMAL(38, 2)
    FROM mart_sip_analytics GROUP BY 2
    UNION ALL
    SELECT 'client_sip_value', client_name, sum(current_value), sum(total_sip_amount)
    FROM mart_sip_analytics GROUP BY 2
    UNION ALL
    SELECT 'scheme_redemptions', scheme_name, sum(redeemed_amount), NULL
    FROM mart_redemption_analytics GROUP BY 2
)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY value DESC, name))::INT AS position,
       name, value, detail
FROM totals QUALIFY position <= if(board = 'client_sip_value', 15, 10)
