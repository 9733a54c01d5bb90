-- doubles: expense_ratio
SELECT row_number() OVER (ORDER BY scheme_id) AS scheme_key, scheme_id, scheme_name, amc_id,
       house.amc_name, category_id, category_name,
       CASE WHEN category_name IN ('Equity', 'ELSS', 'Index') THEN 'Equity'
            WHEN category_name IN ('Debt', 'Liquid') THEN 'Debt'
            WHEN category_name = 'Hybrid' THEN 'Hybrid' END AS asset_class,
       risk_level, expense_ratio
FROM silver_schemes LEFT JOIN dim_amc AS house USING (amc_id)
