WITH replies AS (
    SELECT question_id, reply,
           regexp_replace(reply, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
           if(starts_with(bare, '```'), regexp_replace(trim(bare, '`'), '^json', ''), bare) AS body,
           if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS object
    FROM questions WHERE reply IS NOT NULL
)
SELECT question_id, object IS NOT NULL AS parsed,
       if(parsed, coalesce(object ->> 'executive_summary', ''), left(reply, 400))
           AS executive_summary,
       coalesce(object ->> 'portfolio_commentary', '') AS portfolio_commentary,
       coalesce(object ->> 'sip_commentary', '') AS sip_commentary,
       coalesce(object ->> 'risk_commentary', '') AS risk_commentary,
       coalesce(object ->> '$.recommendations[*]', []) AS recommendations
FROM replies
