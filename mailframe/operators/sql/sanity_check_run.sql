SELECT 'emails' AS "check", (SELECT count(*) FROM stored_emails) AS value
UNION ALL SELECT 'persons', (SELECT count(*) FROM stored_persons)
UNION ALL SELECT 'domains', (SELECT count(*) FROM stored_domains)
UNION ALL SELECT 'with_date', (SELECT count(sent_utc) FROM stored_emails)
UNION ALL SELECT 'year_ok', (SELECT count(year) FROM stored_emails)
UNION ALL SELECT 'month_ok', (SELECT count(month) FROM stored_emails)
UNION ALL SELECT 'day_ok', (SELECT count(day) FROM stored_emails)
UNION ALL SELECT 'hour_ok', (SELECT count(hour) FROM stored_emails)
UNION ALL SELECT 'named_persons', (SELECT count(*) FROM stored_persons WHERE display_name IS NOT NULL AND display_name <> '')
UNION ALL SELECT 'duplicate_body_groups', (SELECT count(*) FROM (SELECT body_sha256 FROM stored_emails GROUP BY 1 HAVING count(*) > 1))
