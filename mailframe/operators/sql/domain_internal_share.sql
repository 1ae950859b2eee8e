WITH pairs AS (
  SELECT e.from_domain_id, r.email_id, r.person_id,
         bool_or(coalesce(r.domain_id = e.from_domain_id, false)) AS internal
  FROM (SELECT DISTINCT email_id, from_domain_id FROM stored_emails WHERE from_domain_id IS NOT NULL) e
  JOIN stored_recipients r USING (email_id)
  GROUP BY ALL
), counted AS (
  SELECT from_domain_id, count(*) AS recipients, count(*) FILTER (internal) AS internal_recipients
  FROM pairs GROUP BY 1
)
SELECT s.from_domain_id, (SELECT min(domain) FROM stored_domains d WHERE d.domain_id = s.from_domain_id) AS domain,
       coalesce(recipients, 0) AS recipients, coalesce(internal_recipients, 0) AS internal_recipients,
       internal_recipients / recipients AS internal_share
FROM (SELECT DISTINCT from_domain_id FROM stored_emails WHERE from_domain_id IS NOT NULL) s
LEFT JOIN counted c ON c.from_domain_id = s.from_domain_id
