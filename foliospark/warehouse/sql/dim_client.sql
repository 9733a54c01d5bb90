SELECT row_number() OVER (ORDER BY client_id) AS client_key, client_id, client_name, dob, pan,
       mobile, email, city, state, advisor_id, risk_category, risk_score, onboarding_date
FROM silver_investors
