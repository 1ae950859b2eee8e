SELECT CAST(year(timezone('UTC', sent_utc)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', sent_utc)) AS INTEGER) AS month,
       count(*) AS messages,
       count(*) FILTER (WHERE coalesce(contains(lower(subject), 'contract'), false)
                            OR coalesce(contains(lower(body), 'contract'), false)) AS hits,
       count(*) FILTER (WHERE coalesce(contains(lower(subject), 'contract'), false)
                            OR coalesce(contains(lower(body), 'contract'), false)) / count(*) AS share
FROM stored_emails
WHERE sent_utc IS NOT NULL
GROUP BY 1, 2
