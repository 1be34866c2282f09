WITH firsts AS (
  SELECT * FROM (SELECT id, ts,
    row_number() OVER (PARTITION BY id ORDER BY extraction_timestamp ASC NULLS LAST, _row_id ASC NULLS LAST) AS rn
    FROM parsed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT f.id, CAST(date_trunc('month', f.ts) AS DATE) AS first_month,
       CAST(date_trunc('month', l.ts) AS DATE) AS latest_month
FROM firsts f JOIN latest l ON f.id = l.id
WHERE f.ts IS NOT NULL AND l.ts IS NOT NULL
  AND date_trunc('month', f.ts) <> date_trunc('month', l.ts)
