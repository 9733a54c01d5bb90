-- doubles: first_value, second_value
WITH asked AS (
    SELECT question_id, regexp_extract(
        text, '(?i)compare\s+(amc|advisor|scheme)s?\s+(.+?)\s+(?:and|vs)\s+(.+?)[\s.?!]*$',
        ['mart', 'one', 'two']) AS hit
    FROM question_branch JOIN question_texts USING (question_id) WHERE branch = 'compare'
), terms AS (
    SELECT question_id, lower(hit.mart) AS mart, unnest([1, 2]) AS side,
           unnest([hit.one, hit.two]) AS term
    FROM asked WHERE hit.mart <> ''
), winners AS (
    SELECT question_id, side, metric, name, coalesce(value, 0) AS value
    FROM (
        SELECT * FROM terms JOIN mart_figures USING (mart) WHERE mart <> 'amc' AND name = term
        UNION ALL
        SELECT * FROM terms JOIN mart_figures USING (mart)
        WHERE mart = 'amc' AND contains(lower(name), lower(term)))
    QUALIFY entity_id = min(entity_id) OVER (PARTITION BY question_id, side)
), lines AS (
    SELECT question_id, mart, unnest(CASE mart
        WHEN 'amc' THEN ['total_aum', 'investor_count', 'scheme_count', 'average_return']
        WHEN 'scheme' THEN ['total_aum', 'average_return', 'investor_count', 'latest_nav']
        ELSE ['total_aum', 'total_revenue', 'total_clients', 'total_commission',
              'active_sip_count'] END) AS metric
    FROM terms WHERE side = 1
)
SELECT question_id, metric, mart, one.name AS first_name, two.name AS second_name,
       if(two.side IS NULL, NULL, one.value) AS first_value,
       if(one.side IS NULL, NULL, two.value) AS second_value
FROM lines
LEFT JOIN (FROM winners WHERE side = 1) AS one USING (question_id, metric)
LEFT JOIN (FROM winners WHERE side = 2) AS two USING (question_id, metric)
