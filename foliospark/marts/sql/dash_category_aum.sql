-- doubles: category_aum
SELECT category_name, sum(total_aum) AS category_aum,
       (row_number() OVER (ORDER BY sum(total_aum) DESC, category_name))::INT AS position
FROM mart_scheme_performance GROUP BY category_name
