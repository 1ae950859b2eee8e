WITH words AS (
  SELECT email_id, unnest(regexp_extract_all(lower(body), '[\pL\p{Nd}]+')) AS word
  FROM stored_emails WHERE body IS NOT NULL
), per_doc AS (
  SELECT email_id, word, count(*) AS c FROM words GROUP BY 1, 2
)
SELECT word, count(*) AS docs, sum(c)::BIGINT AS occurrences
FROM per_doc GROUP BY word
ORDER BY docs DESC, occurrences DESC, word
LIMIT 100
