-- doubles: expense_ratio
SELECT * EXCLUDE (received_at) FROM (
    SELECT * REPLACE (
        trim(scheme_name, ' ') AS scheme_name, trim(amc_name, ' ') AS amc_name,
        trim(category_name, ' ') AS category_name, trim(risk_level, ' ') AS risk_level)
    FROM schemes WHERE scheme_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY scheme_id
    ORDER BY received_at DESC, scheme_name, amc_id, amc_name, category_id, category_name,
             risk_level, expense_ratio) = 1
    AND expense_ratio > 0 AND expense_ratio < 10
