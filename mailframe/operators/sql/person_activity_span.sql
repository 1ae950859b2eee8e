WITH sent AS (
  SELECT from_person_id AS person_id, email_id, sent_utc FROM stored_emails WHERE from_person_id IS NOT NULL
), received AS (
  SELECT DISTINCT r.person_id, r.email_id FROM stored_recipients r WHERE r.person_id IS NOT NULL
), received_t AS (
  SELECT rc.person_id, rc.email_id, e.sent_utc
  FROM received rc LEFT JOIN (SELECT email_id, sent_utc FROM stored_emails) e ON e.email_id = rc.email_id
), s AS (
  SELECT person_id, count(*) AS sent, min(sent_utc) AS f, max(sent_utc) AS l FROM sent GROUP BY 1
), r AS (
  SELECT person_id, count(DISTINCT email_id) AS received, min(sent_utc) AS f, max(sent_utc) AS l
  FROM received_t GROUP BY 1
)
SELECT p.person_id, coalesce(s.sent, 0) AS sent, coalesce(r.received, 0) AS received,
       least(s.f, r.f) AS first_seen, greatest(s.l, r.l) AS last_seen
FROM stored_persons p LEFT JOIN s ON s.person_id = p.person_id LEFT JOIN r ON r.person_id = p.person_id
