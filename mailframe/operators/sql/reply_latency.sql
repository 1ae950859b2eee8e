WITH parents AS (
  SELECT regexp_replace(message_id, '^\s+|\s+$', '', 'g') AS mid, min(email_id) AS parent_email_id
  FROM stored_emails GROUP BY 1
)
SELECT e.email_id, p.parent_email_id,
       CAST(epoch(e.sent_utc) - epoch(pe.sent_utc) AS BIGINT) AS latency_seconds
FROM stored_emails e
JOIN parents p ON p.mid = regexp_replace(e.in_reply_to, '^\s+|\s+$', '', 'g')
JOIN stored_emails pe ON pe.email_id = p.parent_email_id
