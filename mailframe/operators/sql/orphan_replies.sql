SELECT e.email_id, e.in_reply_to
FROM stored_emails e
WHERE regexp_replace(e.in_reply_to, '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(e.in_reply_to, '^\s+|\s+$', '', 'g') NOT IN (
    SELECT regexp_replace(message_id, '^\s+|\s+$', '', 'g') FROM stored_emails WHERE message_id IS NOT NULL)
