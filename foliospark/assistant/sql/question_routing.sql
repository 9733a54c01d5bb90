SELECT question_id,
       CASE WHEN channel = 'report' OR regexp_matches(t,
                '(generate|create)\s+(a\s+)?report|report\s+for|(investment|summary)\s+report')
                THEN 'report'
            WHEN regexp_matches(t, 'top|highest|lowest|best|worst|most|least|total|sum|average|avg')
                OR regexp_matches(t, 'count|how many|rank|bottom|success|profit|performance|ratio')
                OR regexp_matches(t, 'compare|comparison|which|who|what|list|show|find|get')
                OR (regexp_matches(t, '\d') AND regexp_matches(t, 'aum|revenue|gain|loss'))
                OR regexp_matches(t, 'client\s*(id\s*)?\d')
                THEN 'analytical'
            ELSE 'rag' END AS route,
       CASE WHEN regexp_matches(t, 'amc|asset management|fund house') THEN 'amc'
            WHEN regexp_matches(t, 'advisor|adviser|agent|broker') THEN 'advisor'
            WHEN regexp_matches(t, 'sip|installment') THEN 'sip'
            WHEN regexp_matches(t, 'redemption|redeemed|withdrawal') THEN 'redemption'
            WHEN regexp_matches(t, 'revenue|commission|trail') THEN 'revenue'
            WHEN regexp_matches(t, 'scheme|fund|nav') THEN 'scheme'
            WHEN regexp_matches(t, 'company|overall|executive|summary|business') THEN 'executive'
            WHEN regexp_matches(t, 'client|customer|portfolio|holding') THEN 'client' END AS mart
FROM question_texts
