WITH per_id AS (
  SELECT id,
         arg_max_null(organization, (ts IS NOT NULL, ts, extraction_timestamp IS NOT NULL, extraction_timestamp,
                                     _row_id IS NOT NULL, _row_id)) AS company_name,
         count(DISTINCT ts) > 1 AS reposted
  FROM parsed
  WHERE id IS NOT NULL
  GROUP BY id
)
SELECT company_name,
       count(*) AS postings,
       count(*) FILTER (WHERE reposted) AS reposted_postings,
       CAST(count(*) FILTER (WHERE reposted) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repost_rate
FROM per_id
GROUP BY company_name
