SELECT column_name, null_rows, total_rows,
       CASE WHEN total_rows = 0 THEN NULL ELSE CAST(null_rows AS DOUBLE) / total_rows END AS null_share
FROM (
  SELECT name AS column_name, CAST(value AS BIGINT) AS null_rows, (SELECT count(*) FROM postings) AS total_rows
  FROM (UNPIVOT (SELECT
      count(*) FILTER (WHERE job_id IS NULL) AS job_id,
      count(*) FILTER (WHERE job_title IS NULL) AS job_title,
      count(*) FILTER (WHERE date_posted IS NULL) AS date_posted,
      count(*) FILTER (WHERE company_name IS NULL) AS company_name,
      count(*) FILTER (WHERE company_size IS NULL) AS company_size,
      count(*) FILTER (WHERE company_industry IS NULL) AS company_industry,
      count(*) FILTER (WHERE company_url IS NULL) AS company_url,
      count(*) FILTER (WHERE company_followers IS NULL) AS company_followers,
      count(*) FILTER (WHERE employment_type IS NULL) AS employment_type,
      count(*) FILTER (WHERE seniority_level IS NULL) AS seniority_level,
      count(*) FILTER (WHERE direct_apply IS NULL) AS direct_apply,
      count(*) FILTER (WHERE job_url IS NULL) AS job_url,
      count(*) FILTER (WHERE job_location IS NULL) AS job_location,
      count(*) FILTER (WHERE experience_level IS NULL) AS experience_level,
      count(*) FILTER (WHERE job_language IS NULL) AS job_language,
      count(*) FILTER (WHERE work_arrangement IS NULL) AS work_arrangement,
      count(*) FILTER (WHERE _row_id IS NULL) AS _row_id
    FROM postings) ON COLUMNS(*) INTO NAME name VALUE value))
