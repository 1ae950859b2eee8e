SELECT CAST(timezone('UTC', sent_utc) AS DATE) AS day, count(*) AS n
FROM stored_emails
WHERE sent_utc IS NOT NULL
GROUP BY 1
ORDER BY 1
