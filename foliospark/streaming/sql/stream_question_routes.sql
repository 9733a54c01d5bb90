SELECT asked_at::DATE AS asked_date, hour(asked_at)::INT AS asked_hour, route, mart,
       count(*) AS question_count
FROM question_routing JOIN question_texts USING (question_id) GROUP BY ALL
