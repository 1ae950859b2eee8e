WITH target AS (
  SELECT person_id FROM stored_persons
  WHERE lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) = (
    SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM stored_persons ORDER BY person_id LIMIT 1)
), rows AS (
  SELECT e.email_id, e.from_person_id AS person_id, 'from' AS role FROM stored_emails e
  WHERE e.from_person_id IN (SELECT person_id FROM target)
  UNION
  SELECT r.email_id, r.person_id, r.recipient_type AS role FROM stored_recipients r
  WHERE r.person_id IN (SELECT person_id FROM target)
)
SELECT rows.email_id, rows.person_id, rows.role, e.sent_utc
FROM rows LEFT JOIN stored_emails e ON e.email_id = rows.email_id
