-- doubles: value
WITH found AS (
    SELECT branch, regexp_extract(
        t, '(more than|greater than|above|below|less than)\s*(\d+)', ['word', 'number']) AS hit
    FROM question_branch JOIN question_texts USING (question_id)
    WHERE branch IN ('scheme_threshold', 'gain_threshold')
), limits AS (
    SELECT DISTINCT if(branch = 'gain_threshold', 'gain_percent', 'active_scheme_count') AS metric,
           if(hit.word IN ('below', 'less than'), 'lt', 'gt') AS direction,
           try_cast(hit.number AS BIGINT) AS threshold
    FROM found
)
SELECT metric, direction, threshold, entity_id AS client_id, name AS client_name, value,
       count(*) OVER (PARTITION BY metric, direction, threshold) AS match_count
FROM limits JOIN mart_figures USING (metric)
WHERE mart = 'client' AND if(direction = 'gt', value > threshold, value < threshold)
QUALIFY metric = 'active_scheme_count'
    OR row_number() OVER (PARTITION BY metric, direction, threshold ORDER BY entity_id) <= 20
