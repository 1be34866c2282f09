WITH weeks AS (
  SELECT id, CAST(date_trunc('week', timezone('UTC', extraction_timestamp)) AS DATE) AS week FROM raw_postings
), spans AS (
  SELECT min(week) AS a, max(week) AS b FROM weeks WHERE id IS NOT NULL GROUP BY id
), calendar AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start FROM weeks
)
SELECT week_start, count(a) FILTER (WHERE week_start BETWEEN a AND b) AS open_postings,
       count(a) FILTER (WHERE week_start = a) AS first_seen, count(b) FILTER (WHERE week_start = b) AS last_seen
FROM calendar LEFT JOIN spans ON true GROUP BY week_start
