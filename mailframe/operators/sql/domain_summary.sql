WITH p AS (
  SELECT substring(email, instr(email, '@') + 1) AS domain, count(*) AS persons
  FROM stored_persons WHERE instr(email, '@') > 0 GROUP BY 1
), s AS (
  SELECT from_domain_id AS domain_id, count(*) AS sent FROM stored_emails
  WHERE from_domain_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT domain_id, count(DISTINCT email_id) AS received FROM stored_recipients
  WHERE domain_id IS NOT NULL GROUP BY 1
)
SELECT d.domain_id, d.domain, coalesce(p.persons, 0) AS persons, coalesce(s.sent, 0) AS sent,
       coalesce(r.received, 0) AS received
FROM stored_domains d LEFT JOIN p ON p.domain = d.domain LEFT JOIN s ON s.domain_id = d.domain_id
LEFT JOIN r ON r.domain_id = d.domain_id
