SELECT e.from_domain_id, r.domain_id AS to_domain_id, count(DISTINCT e.email_id) AS messages,
       e.from_domain_id = r.domain_id AS same_domain
FROM stored_emails e JOIN stored_recipients r ON r.email_id = e.email_id
WHERE e.from_domain_id IS NOT NULL AND r.domain_id IS NOT NULL
GROUP BY 1, 2
