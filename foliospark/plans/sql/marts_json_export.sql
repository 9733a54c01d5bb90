-- The outer joins give an empty mart one placeholder row, so that its columns are still listed.
WITH exported (mart, present, object) AS (
    SELECT 'client', present, to_json(m)
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM mart_client_portfolio_summary) m ON 1
    UNION ALL SELECT 'advisor', present, to_json(m)
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM mart_advisor_performance) m ON 1
    UNION ALL SELECT 'scheme', present, to_json(m)
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM mart_scheme_performance) m ON 1
    UNION ALL SELECT 'revenue', present, to_json(m)
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM mart_revenue) m ON 1
    UNION ALL SELECT 'sip', present, to_json(m)
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM mart_sip_analytics) m ON 1
    UNION ALL SELECT 'redemption', present, to_json(m)
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM mart_redemption_analytics) m ON 1
    UNION ALL SELECT 'amc', present, to_json(m)
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM mart_amc_business) m ON 1
    UNION ALL SELECT 'executive', present, to_json(m)
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM mart_executive_dashboard) m ON 1
), cells AS (
    SELECT mart, present, unnest(json_keys(object)) AS column_name,
           unnest(object ->> '$.*') AS cell
    FROM exported
)
SELECT mart, column_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
       if(column_name LIKE '%name', coalesce(sum(length(cell)), 0), NULL)::BIGINT AS text_chars
FROM cells WHERE column_name <> 'present' GROUP BY mart, column_name
