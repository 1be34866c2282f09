WITH ordered AS (
  SELECT _row_id, job_id, date_posted,
         lead(_row_id) OVER w AS next_row_id,
         lead(job_id) OVER w AS next_job_id,
         lead(date_posted) OVER w AS next_ts
  FROM postings
  WHERE company_name IS NOT NULL AND job_title IS NOT NULL AND date_posted IS NOT NULL
  WINDOW w AS (PARTITION BY company_name, job_title ORDER BY date_posted, job_id NULLS LAST, _row_id)
)
SELECT _row_id, next_row_id, job_id, next_job_id,
       CAST(epoch_us(next_ts) - epoch_us(date_posted) AS DOUBLE) / 3.6e9 AS gap_hours
FROM ordered
WHERE next_row_id IS NOT NULL
  AND CAST(epoch_us(next_ts) - epoch_us(date_posted) AS DOUBLE) / 3.6e9 <= 168.0
