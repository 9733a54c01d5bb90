SELECT * EXCLUDE (received_at) REPLACE (upper(pan) AS pan, lower(email) AS email)
FROM (
    SELECT * FROM (
        SELECT * EXCLUDE (goals) REPLACE (
            trim(client_name, ' ') AS client_name, trim(pan, ' ') AS pan,
            trim(mobile, ' ') AS mobile, trim(email, ' ') AS email,
            trim(address_line, ' ') AS address_line, trim(city, ' ') AS city,
            trim(state, ' ') AS state, trim(pincode, ' ') AS pincode,
            trim(risk_category, ' ') AS risk_category)
        FROM investors WHERE client_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY client_id
        ORDER BY received_at DESC, client_name, dob, pan, mobile, email, advisor_id,
                 onboarding_date, address_line, city, state, pincode, risk_category,
                 risk_score) = 1)
WHERE length(pan) = 10
