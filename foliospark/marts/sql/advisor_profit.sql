-- doubles: total_profit, total_aum, revenue, commission
WITH results AS (
    SELECT advisor_name, coalesce(sum(gain_loss), 0) AS profit,
           count(*) FILTER (gain_loss <> 0) AS clients, count(*) FILTER (gain_loss > 0) AS winners,
           coalesce(sum(current_value) FILTER (gain_loss <> 0), 0) AS worth
    FROM mart_client_portfolio_summary WHERE advisor_name <> '' GROUP BY advisor_name
)
SELECT advisor_name, profit AS total_profit, clients AS total_clients, winners AS positive_clients,
       if(clients > 0, 100 * winners / clients, 0) AS success_ratio,
       if(clients > 0, profit::VARCHAR::DOUBLE / clients, 0) AS avg_profit, worth AS total_aum,
       total_revenue AS revenue, total_commission AS commission, active_sip_count AS active_sips
FROM results JOIN mart_advisor_performance USING (advisor_name)
QUALIFY advisor_id = min(advisor_id) OVER (PARTITION BY advisor_name)
