WITH t AS (
  SELECT email_id, from_person_id, sent_utc, lower(subject) LIKE 're:%'
         AND trim(coalesce(in_reply_to, '')) = '' AND trim(coalesce(msg_references, '')) = '' AS bare,
         regexp_replace(
           regexp_replace(regexp_replace(lower(subject), '\s+', ' ', 'g'), '^((re|fw|fwd):\s*)+', ''),
           '^\s+|\s+$', '', 'g') AS topic
  FROM stored_emails
), candidates AS (
  SELECT b.email_id, p.email_id AS parent, row_number() OVER (PARTITION BY b.email_id ORDER BY p.sent_utc DESC, p.email_id) AS n
  FROM t b JOIN t p ON p.topic = b.topic AND p.topic <> '' AND p.sent_utc < b.sent_utc
  WHERE b.bare AND EXISTS (SELECT 1 FROM stored_recipients r WHERE r.email_id = p.email_id AND r.person_id = b.from_person_id)
)
SELECT t.email_id, c.parent AS parent_email_id
FROM t LEFT JOIN candidates c ON c.email_id = t.email_id AND c.n = 1
WHERE t.bare
