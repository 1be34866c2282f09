SELECT id, count(DISTINCT _row_id) AS versions,
       timezone('UTC', min(extraction_timestamp)) AS first_seen,
       timezone('UTC', max(extraction_timestamp)) AS last_seen,
       count(DISTINCT ts) AS dates, count(DISTINCT ts) > 1 AS reposted
FROM parsed WHERE id IS NOT NULL GROUP BY id
