SELECT email_id, sent_utc, subject,
       substring(body, greatest(1, instr(lower(body), 'contract') - 40), 160) AS context
FROM stored_emails
WHERE contains(lower(subject), 'contract') OR contains(lower(body), 'contract')
ORDER BY sent_utc ASC NULLS FIRST, email_id
LIMIT 50
