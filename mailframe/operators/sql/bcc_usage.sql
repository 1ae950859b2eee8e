WITH bcc AS (SELECT DISTINCT email_id FROM stored_recipients WHERE recipient_type = 'bcc')
SELECT e.from_person_id, count(*) AS messages, count(b.email_id) AS with_bcc,
       count(b.email_id) / count(*) AS share
FROM stored_emails e LEFT JOIN bcc b ON b.email_id = e.email_id
WHERE e.from_person_id IS NOT NULL
GROUP BY 1
