-- doubles: value
WITH ranked AS (
    SELECT *, 'desc' AS sort_order,
           row_number() OVER (PARTITION BY mart, metric ORDER BY value DESC, name) AS position
    FROM name_totals
    UNION ALL
    SELECT *, 'asc', row_number() OVER (PARTITION BY mart, metric ORDER BY value, name)
    FROM name_totals
)
SELECT question_id, position, mart, metric, name, value
FROM question_branch
JOIN question_metric USING (question_id)
JOIN ranked USING (mart, metric, sort_order)
WHERE branch = 'ranked' AND position <= top_n
