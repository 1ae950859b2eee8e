WITH dated AS (
  SELECT from_person_id, sent_utc FROM stored_emails
  WHERE from_person_id IS NOT NULL AND sent_utc IS NOT NULL
), firsts AS (
  SELECT from_person_id, min(sent_utc) AS f FROM dated GROUP BY 1
), new AS (
  SELECT CAST(year(timezone('UTC', f)) AS INTEGER) AS year, CAST(month(timezone('UTC', f)) AS INTEGER) AS month,
         count(*) AS new_senders FROM firsts GROUP BY 1, 2
), active AS (
  SELECT CAST(year(timezone('UTC', sent_utc)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', sent_utc)) AS INTEGER) AS month,
         count(DISTINCT from_person_id) AS active_senders FROM dated GROUP BY 1, 2
)
SELECT n.year, n.month, n.new_senders, a.active_senders
FROM new n LEFT JOIN active a ON a.year = n.year AND a.month = n.month
