WITH words AS (
  SELECT DISTINCT email_id, year(sent_utc) * 12 + month(sent_utc) - 1 AS m,
         unnest(list_transform(regexp_extract_all(concat_ws(chr(10), subject, body), '[\pL\p{Nd}]+'), lambda w: lower(w))) AS word
  FROM stored_emails WHERE sent_utc IS NOT NULL
), sizes AS (
  SELECT m, n, sum(n) OVER (ORDER BY m) - n AS past
  FROM (SELECT year(sent_utc) * 12 + month(sent_utc) - 1 AS m, count(*) AS n FROM stored_emails WHERE sent_utc IS NOT NULL GROUP BY 1)
), counts AS (
  SELECT m, word, d, sum(d) OVER (PARTITION BY word ORDER BY m) - d AS e
  FROM (SELECT m, word, count(*) AS d FROM words GROUP BY ALL)
), scored AS (
  SELECT m, word, d, e,
         2 * (d * ln(d / (n * ((d + e) / (n + past))))
              + CASE WHEN e > 0 THEN e * ln(e / (past * ((d + e) / (n + past)))) ELSE 0 END) AS score
  FROM counts JOIN sizes USING (m) WHERE d * past > e * n
)
SELECT (m // 12)::INTEGER AS year, (m % 12 + 1)::INTEGER AS month, word, d::BIGINT AS docs, e::BIGINT AS earlier_docs, score
FROM scored
QUALIFY row_number() OVER (PARTITION BY m ORDER BY score DESC, word) <= 20
