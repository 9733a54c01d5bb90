SELECT * EXCLUDE (received_at) REPLACE (upper(status) AS status)
FROM (
    SELECT * FROM (
        SELECT * REPLACE (
            trim(advisor_name, ' ') AS advisor_name, trim(branch_name, ' ') AS branch_name,
            trim(city, ' ') AS city, trim(region_name, ' ') AS region_name,
            trim(status, ' ') AS status)
        FROM advisors WHERE advisor_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY advisor_id
        ORDER BY received_at DESC, advisor_name, branch_id, branch_name, city, region_id,
                 region_name, joining_date, status) = 1)
