-- doubles: gain_loss, total_aum, total_revenue
WITH best AS (
    SELECT client_id, client_name, gain_loss, advisor_name FROM mart_client_portfolio_summary
    WHERE client_id IS NOT NULL ORDER BY coalesce(gain_loss, 0) DESC, client_id LIMIT 1
)
(SELECT 'best_client_advisor' AS spotlight, client_id, client_name, gain_loss, advisor_id,
        advisor_name, total_aum, total_clients, total_revenue, active_sip_count
 FROM best JOIN mart_advisor_performance USING (advisor_name)
 WHERE advisor_name <> '' ORDER BY advisor_id LIMIT 1)
UNION ALL
(SELECT 'top_revenue_advisor', NULL, NULL, NULL, advisor_id, advisor_name, total_aum,
        total_clients, total_revenue, active_sip_count
 FROM mart_advisor_performance ORDER BY total_revenue DESC, advisor_id LIMIT 1)
