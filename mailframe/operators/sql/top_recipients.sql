SELECT r.person_id, p.email, count(DISTINCT r.email_id) AS n
FROM stored_recipients r JOIN stored_persons p ON p.person_id = r.person_id
WHERE r.recipient_type IN ('to', 'cc', 'bcc')
GROUP BY r.person_id, p.email
ORDER BY n DESC, r.person_id
LIMIT 25
