SELECT question_id,
       CASE WHEN regexp_matches(t, 'client\s*(id\s*)?\d') AND NOT regexp_matches(t, 'top|compare')
                THEN 'client'
            WHEN 'advisor' IN t AND 'highest' IN t AND regexp_matches(t, 'gain|profit')
                AND regexp_matches(t, 'client|portfolio') THEN 'best_client_advisor'
            WHEN 'advisor' IN t AND 'highest' IN t AND 'revenue' IN t
                AND regexp_matches(t, 'clients|manage') THEN 'top_revenue_advisor'
            WHEN regexp_matches(t, 'compare|comparison') THEN 'compare'
            WHEN regexp_matches(t,
                'executive summary|management report|overall business|business health')
                THEN 'executive'
            WHEN regexp_matches(t, 'how many|count')
                AND mart IN ('advisor', 'client', 'scheme', 'sip', 'amc') THEN 'count'
            WHEN has_limit AND 'client' IN t AND 'scheme' IN t
                AND regexp_matches(t, 'active|schemes') THEN 'scheme_threshold'
            WHEN has_limit AND 'gain' IN t THEN 'gain_threshold'
            WHEN regexp_matches(t, 'advisor|adviser')
                AND regexp_matches(t, 'success|profit|ratio|performance|gain')
                THEN 'advisor_ranking'
            WHEN mart IS NULL OR mart = 'executive' THEN 'declined'
            WHEN regexp_matches(t, 'total|sum') AND 'top' NOT IN t THEN 'total'
            WHEN regexp_matches(t, 'average|avg')
                AND NOT regexp_matches(t, 'highest|lowest|best|worst|top|most|least')
                THEN 'average'
            ELSE 'ranked' END AS branch
FROM (
    SELECT *, regexp_matches(t, '(more than|greater than|above|below|less than)\s*\d') AS has_limit
    FROM question_routing JOIN question_texts USING (question_id))
WHERE route = 'analytical'
