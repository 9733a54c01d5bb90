SELECT question_id, asked_at, channel, text, lower(text) AS t
FROM questions WHERE regexp_matches(text, '[^[:space:]]')
