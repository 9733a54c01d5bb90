SELECT row_number() OVER (ORDER BY advisor_id) AS advisor_key, advisor_id, advisor_name, branch_id,
       branch_name, city, region_id, region_name, region_name AS zone, joining_date, status
FROM silver_advisors
