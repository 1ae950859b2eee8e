WITH daily AS (
  SELECT from_person_id, CAST(timezone('UTC', sent_utc) AS DATE) AS day, count(*) AS n
  FROM stored_emails WHERE sent_utc IS NOT NULL AND from_person_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.from_person_id, a.day, a.n,
       (SELECT sum(b.n) FROM daily b WHERE b.from_person_id = a.from_person_id
          AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) / 7.0 AS avg7
FROM daily a
