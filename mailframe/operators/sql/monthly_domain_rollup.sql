WITH dated AS (
  SELECT CAST(year(timezone('UTC', e.sent_utc)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', e.sent_utc)) AS INTEGER) AS month,
         coalesce(d.domain, '(none)') AS domain
  FROM stored_emails e LEFT JOIN stored_domains d ON d.domain_id = e.from_domain_id
  WHERE e.sent_utc IS NOT NULL
)
SELECT CAST(3 - (grouping(year) + grouping(month) + grouping(domain)) AS INTEGER) AS level,
       year, month, domain, count(*) AS n
FROM dated
GROUP BY ROLLUP (year, month, domain)
