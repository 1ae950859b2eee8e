WITH addr AS (
  SELECT r.email_id, r.recipient_type, p.email
  FROM stored_recipients r JOIN stored_persons p ON p.person_id = r.person_id
  WHERE r.recipient_type IN ('to', 'cc')
), lists AS (
  SELECT email_id,
         string_agg(email, ',' ORDER BY email) FILTER (WHERE recipient_type = 'to') AS to_emails,
         string_agg(email, ',' ORDER BY email) FILTER (WHERE recipient_type = 'cc') AS cc_emails
  FROM addr GROUP BY email_id
)
SELECT e.email_id, e.sent_utc, e.year, e.month, e.day, e.hour, e.subject,
       p.email AS from_email, p.display_name AS from_name, l.to_emails, l.cc_emails
FROM stored_emails e
LEFT JOIN stored_persons p ON p.person_id = e.from_person_id
LEFT JOIN lists l ON l.email_id = e.email_id
