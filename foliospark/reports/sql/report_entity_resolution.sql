WITH entities AS (
    SELECT DISTINCT mart, entity_id, name, lower(name) AS lowered
    FROM mart_figures WHERE entity_id IS NOT NULL
), searches AS (
    SELECT DISTINCT mart, identifier, lower(identifier) AS piece,
           regexp_full_match(identifier, '[0-9]+') AS is_id
    FROM report_requests
), matches AS (
    SELECT mart, identifier, count(*) AS found, min(entity_id) AS entity_id, min(name) AS name
    FROM searches JOIN entities USING (mart)
    WHERE if(is_id, entity_id::VARCHAR = identifier, contains(lowered, piece))
    GROUP BY ALL
)
SELECT question_id, mart,
       CASE WHEN mart = 'executive' OR found = 1 THEN 'ok'
            WHEN identifier IS NULL THEN 'no_identifier'
            WHEN found IS NULL THEN 'not_found' ELSE 'ambiguous' END AS status,
       coalesce(found, 0) AS match_count, if(found = 1, entity_id, NULL) AS entity_id,
       if(found = 1, name, NULL) AS entity_name
FROM report_requests LEFT JOIN matches USING (mart, identifier)
