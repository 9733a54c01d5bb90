SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, day(d)::INT AS day,
       month(d)::INT AS month, monthname(d) AS month_name, quarter(d)::INT AS quarter,
       year(d)::INT AS year,
       CASE WHEN month(d) >= 4 THEN year(d) || '-' || (year(d) + 1)
            ELSE (year(d) - 1) || '-' || year(d) END AS financial_year
FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (d)
