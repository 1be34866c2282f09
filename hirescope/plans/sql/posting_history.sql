SELECT id, _row_id, timezone('UTC', extraction_timestamp) AS valid_from,
       timezone('UTC', lead(extraction_timestamp) OVER w) AS valid_to,
       coalesce(lead(place) OVER w, versions + 1) - place AS versions,
       job_title, date_posted, company_name, employment_type, seniority_level, direct_apply, job_url,
       job_location, experience_level, job_language, work_arrangement
FROM (
  SELECT *, row_number() OVER v AS place, count(*) OVER (PARTITION BY id) AS versions,
         lag(content) OVER v IS DISTINCT FROM content AS changed
  FROM (
    SELECT *, {'a': job_title, 'b': date_posted, 'c': company_name, 'd': employment_type, 'e': seniority_level,
               'f': direct_apply, 'g': job_url, 'h': job_location, 'i': experience_level, 'j': job_language,
               'k': work_arrangement} AS content
    FROM (
      SELECT DISTINCT id, _row_id, extraction_timestamp, title AS job_title, ts AS date_posted, organization AS company_name,
             employment_type, seniority AS seniority_level,
             CASE lower(directapply) WHEN 'true' THEN true WHEN 'false' THEN false END AS direct_apply,
             url AS job_url, location_city AS job_location, ai_experience_level AS experience_level,
             ai_job_language AS job_language, ai_work_arrangement AS work_arrangement
      FROM parsed WHERE id IS NOT NULL))
  WINDOW v AS (PARTITION BY id ORDER BY extraction_timestamp, _row_id))
WHERE changed
WINDOW w AS (PARTITION BY id ORDER BY extraction_timestamp, _row_id)
