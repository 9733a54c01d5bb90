-- doubles: total_aum, total_commission, total_revenue, average_client_aum
SELECT * FROM (
    SELECT unnest(['Desk', 'vrek', 'VREK', 'D''', 'É']) AS term, * FROM mart_advisor_performance)
WHERE contains(advisor_name, term)
