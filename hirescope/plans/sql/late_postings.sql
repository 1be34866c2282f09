WITH firsts AS (
  SELECT * FROM (SELECT id, ts, extraction_timestamp,
    row_number() OVER (PARTITION BY id ORDER BY extraction_timestamp ASC NULLS LAST, _row_id ASC NULLS LAST) AS rn
    FROM parsed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, ts AS posted, timezone('UTC', extraction_timestamp) AS first_seen,
       (epoch_us(timezone('UTC', extraction_timestamp)) - epoch_us(ts)) / 86400e6 AS lag_days
FROM firsts
WHERE (epoch_us(timezone('UTC', extraction_timestamp)) - epoch_us(ts)) / 86400e6 > 28
