WITH addr AS (
  SELECT r.email_id, r.recipient_type, p.email
  FROM stored_recipients r JOIN stored_persons p ON p.person_id = r.person_id
  WHERE r.recipient_type IN ('to', 'cc')
)
SELECT e.email_id,
       (SELECT string_agg(a.email, ',' ORDER BY a.email) FROM addr a
         WHERE a.email_id = e.email_id AND a.recipient_type = 'to') AS to_emails,
       (SELECT string_agg(a.email, ',' ORDER BY a.email) FROM addr a
         WHERE a.email_id = e.email_id AND a.recipient_type = 'cc') AS cc_emails
FROM stored_emails e
