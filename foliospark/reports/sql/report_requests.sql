WITH requests AS (
    SELECT question_id, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS request,
           if(mart IN ('advisor', 'scheme', 'amc', 'executive'), mart, 'client') AS kind
    FROM question_routing JOIN question_texts USING (question_id) WHERE route = 'report'
), read AS (
    SELECT *,
           coalesce(
               if(kind = 'client',
                  nullif(regexp_extract(request, '(?i)client\s+(?:id\s+)?(\d+)', 1), ''), NULL),
               nullif(regexp_replace(regexp_extract(request, '(?i)for\s+(.+?)\s*[.?!]*$', 1),
                                     '(?i)^(the\s+)?' || kind || '\s+', ''), '')) AS subject,
           subject IS NULL AND NOT regexp_matches(request, '(?i)\b(report|generate|create)\b')
               AS is_bare
    FROM requests
)
SELECT question_id, if(is_bare AND kind <> 'executive', 'client', kind) AS mart,
       CASE WHEN kind = 'executive' THEN NULL WHEN is_bare THEN request ELSE subject END
           AS identifier
FROM read
