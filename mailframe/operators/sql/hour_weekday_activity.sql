SELECT CAST(isodow(timezone('UTC', sent_utc)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', sent_utc)) AS INTEGER) AS hour,
       count(*) AS n
FROM stored_emails
WHERE sent_utc IS NOT NULL
GROUP BY 1, 2
