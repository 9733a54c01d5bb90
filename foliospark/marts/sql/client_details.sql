-- doubles: total_investment, current_value, gain_loss, gain_percent, total_units
WITH plans AS (
    SELECT client_id,
           list(struct_pack(scheme_id, scheme_name, installment_count,
                            total_sip_amount := total_sip_amount::VARCHAR::DOUBLE)
                ORDER BY scheme_id) AS lines
    FROM mart_sip_analytics GROUP BY client_id
), sales AS (
    SELECT client_id,
           list(struct_pack(redemption_year, redemption_month, scheme_name, redemption_count,
                            redeemed_amount := redeemed_amount::VARCHAR::DOUBLE)
                ORDER BY redemption_year, redemption_month, scheme_name) AS lines
    FROM mart_redemption_analytics GROUP BY client_id
)
SELECT portfolio.* EXCLUDE (last_updated_date), coalesce(plans.lines, []) AS sips,
       coalesce(sales.lines, []) AS redemptions
FROM mart_client_portfolio_summary AS portfolio
LEFT JOIN plans USING (client_id)
LEFT JOIN sales USING (client_id)
WHERE client_id IS NOT NULL
