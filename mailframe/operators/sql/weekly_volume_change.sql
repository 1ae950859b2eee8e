WITH counts AS (
  SELECT CAST(date_trunc('week', timezone('UTC', sent_utc)) AS DATE) AS week_start, count(*) AS n
  FROM stored_emails WHERE sent_utc IS NOT NULL GROUP BY 1
), weeks AS (
  SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM counts
), full_weeks AS (
  SELECT w.week_start, coalesce(c.n, 0) AS n FROM weeks w LEFT JOIN counts c ON c.week_start = w.week_start
)
SELECT week_start, n, n - lag(n) OVER (ORDER BY week_start) AS change FROM full_weeks
