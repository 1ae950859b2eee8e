SELECT e.from_person_id AS src, r.person_id AS dst, count(DISTINCT e.email_id) AS messages
FROM stored_emails e JOIN stored_recipients r ON r.email_id = e.email_id
WHERE e.from_person_id IS NOT NULL AND r.recipient_type IN ('to', 'cc', 'bcc')
GROUP BY 1, 2
