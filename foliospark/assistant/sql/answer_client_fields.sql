-- doubles: value
WITH asked AS (
    SELECT question_id,
           try_cast(regexp_extract(t, 'client\s*(?:id\s*)?(\d+)', 1) AS BIGINT) AS client_id,
           CASE WHEN regexp_matches(t, 'summar|including|full detail|everything about')
                    THEN 'details'
                WHEN 'unit' IN t THEN 'total_units'
                WHEN 'current' IN t AND 'value' IN t THEN 'current_value'
                WHEN regexp_matches(t, 'investment|invested') THEN 'total_investment'
                WHEN regexp_matches(t, 'gain|loss|profit') THEN 'gain_loss'
                WHEN 'advisor' IN t THEN 'advisor_name'
                WHEN 'scheme count' IN t OR ('scheme' IN t AND 'how many' IN t)
                    THEN 'active_scheme_count'
                ELSE 'details' END AS wanted
    FROM question_branch JOIN question_texts USING (question_id) WHERE branch = 'client'
)
SELECT question_id, client_id, last_updated_date IS NOT NULL AS found,
       if(found, wanted, NULL) AS field, client_name, advisor_name,
       if(metric IS NULL, NULL, coalesce(value, 0)) AS value
FROM asked
LEFT JOIN mart_client_portfolio_summary USING (client_id)
LEFT JOIN mart_figures ON mart = 'client' AND entity_id = client_id AND metric = wanted
