WITH per_id AS (
  SELECT id,
         arg_max_null(organization, (ts IS NOT NULL, ts, extraction_timestamp IS NOT NULL, extraction_timestamp,
                                _row_id IS NOT NULL, _row_id)) AS company_name,
         floor((epoch_us(max(extraction_timestamp)) - epoch_us(min(extraction_timestamp))) / 86400000000) AS days_open,
         count(DISTINCT _load_id) AS loads
  FROM parsed
  WHERE id IS NOT NULL
  GROUP BY id
)
SELECT company_name,
       count(*) AS postings,
       count(*) FILTER (WHERE loads > 1) AS refetched_postings,
       avg(days_open) AS avg_days_open,
       median(days_open) AS median_days_open,
       max(days_open) AS max_days_open
FROM per_id
GROUP BY company_name
