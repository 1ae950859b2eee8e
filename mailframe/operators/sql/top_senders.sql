SELECT coalesce(p.display_name, p.email) AS sender, count(*) AS n
FROM stored_emails e JOIN stored_persons p ON p.person_id = e.from_person_id
GROUP BY 1
ORDER BY n DESC, sender
LIMIT 25
