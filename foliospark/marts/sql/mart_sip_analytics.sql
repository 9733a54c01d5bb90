-- doubles: total_sip_amount, total_units, latest_nav, current_value
SELECT client_id, client_name, scheme_id, scheme_name, count(*) AS installment_count,
       sum(installment_amount) AS total_sip_amount, sum(units) AS total_units, latest_nav,
       round(sum(units) * latest_nav, 2) AS current_value
FROM fact_sip_installments
LEFT JOIN dim_client USING (client_key)
LEFT JOIN dim_scheme USING (scheme_key)
LEFT JOIN (SELECT scheme_key, max(latest_nav) AS latest_nav FROM latest_holdings GROUP BY ALL)
    USING (scheme_key)
GROUP BY client_id, client_name, scheme_id, scheme_name, latest_nav
