SELECT email_id, sent_utc, from_person_id, subject
FROM stored_emails
WHERE sent_utc >= TIMESTAMPTZ '2001-01-01 00:00:00+00' AND sent_utc < TIMESTAMPTZ '2001-04-01 00:00:00+00'
