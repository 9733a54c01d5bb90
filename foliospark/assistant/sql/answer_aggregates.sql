WITH sums AS (
    SELECT mart, metric, count(*) AS named, sum(value)::VARCHAR::DOUBLE AS total
    FROM name_totals GROUP BY ALL
), counts AS (
    SELECT mart, if(mart = 'sip', count(*) FILTER (metric = 'total_units'),
                    count(DISTINCT name) FILTER (name <> '')) AS entities
    FROM mart_figures GROUP BY mart
)
SELECT question_id, branch, mart, if(branch = 'count', NULL, metric) AS metric,
       if(branch = 'count', NULL, coalesce(named, 0)) AS name_count,
       coalesce(CASE branch WHEN 'count' THEN entities WHEN 'total' THEN total
                            ELSE total / named END, 0) AS value
FROM question_branch
JOIN question_metric USING (question_id)
LEFT JOIN sums USING (mart, metric)
LEFT JOIN counts USING (mart)
WHERE branch IN ('count', 'total', 'average')
