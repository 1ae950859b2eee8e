WITH t AS (
  SELECT regexp_replace(
           regexp_replace(regexp_replace(lower(subject), '\s+', ' ', 'g'), '^((re|fw|fwd):\s*)+', ''),
           '^\s+|\s+$', '', 'g') AS topic,
         from_person_id, sent_utc
  FROM stored_emails
)
SELECT topic, count(*) AS messages, count(DISTINCT from_person_id) AS senders,
       min(sent_utc) AS first_sent, max(sent_utc) AS last_sent
FROM t WHERE topic <> ''
GROUP BY topic HAVING count(*) >= 2
