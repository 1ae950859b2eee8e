WITH per AS (
  SELECT email_id, count(DISTINCT person_id) AS recipients FROM stored_recipients
  WHERE person_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(per.recipients, 0) AS recipients, count(*) AS messages
FROM stored_emails e LEFT JOIN per ON per.email_id = e.email_id
GROUP BY 1
