SELECT sum(CASE WHEN year IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS year_ok,
       sum(CASE WHEN month IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS month_ok,
       sum(CASE WHEN day IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS day_ok,
       sum(CASE WHEN hour IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS hour_ok
FROM stored_emails
