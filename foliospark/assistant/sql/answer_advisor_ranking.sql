-- doubles: total_profit, total_aum
WITH asked AS (
    SELECT question_id, top_n,
           CASE WHEN regexp_matches(t, 'profit|gain') THEN 'total_profit'
                WHEN regexp_matches(t, 'success|ratio') THEN 'success_ratio'
                ELSE 'total_clients' END AS ranked_by
    FROM question_branch
    JOIN question_metric USING (question_id)
    JOIN question_texts USING (question_id)
    WHERE branch = 'advisor_ranking'
), ranked AS (
    SELECT *, 'total_profit' AS ranked_by,
           row_number() OVER (ORDER BY total_profit DESC, advisor_name) AS position
    FROM advisor_profit
    UNION ALL
    SELECT *, 'success_ratio', row_number() OVER (ORDER BY success_ratio DESC, advisor_name)
    FROM advisor_profit
    UNION ALL
    SELECT *, 'total_clients', row_number() OVER (ORDER BY total_clients DESC, advisor_name)
    FROM advisor_profit
)
SELECT question_id, position, ranked_by, advisor_name, total_profit, success_ratio, total_clients,
       total_aum
FROM asked JOIN ranked USING (ranked_by) WHERE position <= top_n
