WITH sent AS (SELECT from_person_id FROM stored_emails WHERE from_person_id IS NOT NULL)
SELECT from_person_id, count(*) AS estimate
FROM sent
GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sent)
