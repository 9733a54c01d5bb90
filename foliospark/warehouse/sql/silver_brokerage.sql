SELECT * FROM brokerage WHERE brokerage_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY brokerage_id
    ORDER BY received_at DESC, transaction_id, advisor_id, scheme_id, commission_date,
             commission_amount) = 1
