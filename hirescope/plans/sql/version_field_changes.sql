-- One row per distinct version; each version against the one fetched before it.
WITH versions AS (SELECT DISTINCT ON (_row_id) * FROM raw_postings WHERE id IS NOT NULL),
ordered AS (
  SELECT id, title, date_posted, organization, linkedin_org_employees, linkedin_org_url, linkedin_org_industry, linkedin_org_followers, employment_type, seniority, directapply, url, location_city, ai_experience_level, ai_job_language, ai_work_arrangement, source,
         row_number() OVER w AS rn,
         lag(title) OVER w AS prev_title,
         lag(date_posted) OVER w AS prev_date_posted,
         lag(organization) OVER w AS prev_organization,
         lag(linkedin_org_employees) OVER w AS prev_linkedin_org_employees,
         lag(linkedin_org_url) OVER w AS prev_linkedin_org_url,
         lag(linkedin_org_industry) OVER w AS prev_linkedin_org_industry,
         lag(linkedin_org_followers) OVER w AS prev_linkedin_org_followers,
         lag(employment_type) OVER w AS prev_employment_type,
         lag(seniority) OVER w AS prev_seniority,
         lag(directapply) OVER w AS prev_directapply,
         lag(url) OVER w AS prev_url,
         lag(location_city) OVER w AS prev_location_city,
         lag(ai_experience_level) OVER w AS prev_ai_experience_level,
         lag(ai_job_language) OVER w AS prev_ai_job_language,
         lag(ai_work_arrangement) OVER w AS prev_ai_work_arrangement,
         lag(source) OVER w AS prev_source
  FROM versions
  WINDOW w AS (PARTITION BY id ORDER BY extraction_timestamp, _row_id)
),
pairs AS (SELECT * FROM ordered WHERE rn > 1)
SELECT 'title' AS column_name, count(*) FILTER (WHERE title IS DISTINCT FROM prev_title) AS changes,
       count(DISTINCT id) FILTER (WHERE title IS DISTINCT FROM prev_title) AS ids_changed FROM pairs
UNION ALL
SELECT 'date_posted' AS column_name, count(*) FILTER (WHERE date_posted IS DISTINCT FROM prev_date_posted) AS changes,
       count(DISTINCT id) FILTER (WHERE date_posted IS DISTINCT FROM prev_date_posted) AS ids_changed FROM pairs
UNION ALL
SELECT 'organization' AS column_name, count(*) FILTER (WHERE organization IS DISTINCT FROM prev_organization) AS changes,
       count(DISTINCT id) FILTER (WHERE organization IS DISTINCT FROM prev_organization) AS ids_changed FROM pairs
UNION ALL
SELECT 'linkedin_org_employees' AS column_name, count(*) FILTER (WHERE linkedin_org_employees IS DISTINCT FROM prev_linkedin_org_employees) AS changes,
       count(DISTINCT id) FILTER (WHERE linkedin_org_employees IS DISTINCT FROM prev_linkedin_org_employees) AS ids_changed FROM pairs
UNION ALL
SELECT 'linkedin_org_url' AS column_name, count(*) FILTER (WHERE linkedin_org_url IS DISTINCT FROM prev_linkedin_org_url) AS changes,
       count(DISTINCT id) FILTER (WHERE linkedin_org_url IS DISTINCT FROM prev_linkedin_org_url) AS ids_changed FROM pairs
UNION ALL
SELECT 'linkedin_org_industry' AS column_name, count(*) FILTER (WHERE linkedin_org_industry IS DISTINCT FROM prev_linkedin_org_industry) AS changes,
       count(DISTINCT id) FILTER (WHERE linkedin_org_industry IS DISTINCT FROM prev_linkedin_org_industry) AS ids_changed FROM pairs
UNION ALL
SELECT 'linkedin_org_followers' AS column_name, count(*) FILTER (WHERE linkedin_org_followers IS DISTINCT FROM prev_linkedin_org_followers) AS changes,
       count(DISTINCT id) FILTER (WHERE linkedin_org_followers IS DISTINCT FROM prev_linkedin_org_followers) AS ids_changed FROM pairs
UNION ALL
SELECT 'employment_type' AS column_name, count(*) FILTER (WHERE employment_type IS DISTINCT FROM prev_employment_type) AS changes,
       count(DISTINCT id) FILTER (WHERE employment_type IS DISTINCT FROM prev_employment_type) AS ids_changed FROM pairs
UNION ALL
SELECT 'seniority' AS column_name, count(*) FILTER (WHERE seniority IS DISTINCT FROM prev_seniority) AS changes,
       count(DISTINCT id) FILTER (WHERE seniority IS DISTINCT FROM prev_seniority) AS ids_changed FROM pairs
UNION ALL
SELECT 'directapply' AS column_name, count(*) FILTER (WHERE directapply IS DISTINCT FROM prev_directapply) AS changes,
       count(DISTINCT id) FILTER (WHERE directapply IS DISTINCT FROM prev_directapply) AS ids_changed FROM pairs
UNION ALL
SELECT 'url' AS column_name, count(*) FILTER (WHERE url IS DISTINCT FROM prev_url) AS changes,
       count(DISTINCT id) FILTER (WHERE url IS DISTINCT FROM prev_url) AS ids_changed FROM pairs
UNION ALL
SELECT 'location_city' AS column_name, count(*) FILTER (WHERE location_city IS DISTINCT FROM prev_location_city) AS changes,
       count(DISTINCT id) FILTER (WHERE location_city IS DISTINCT FROM prev_location_city) AS ids_changed FROM pairs
UNION ALL
SELECT 'ai_experience_level' AS column_name, count(*) FILTER (WHERE ai_experience_level IS DISTINCT FROM prev_ai_experience_level) AS changes,
       count(DISTINCT id) FILTER (WHERE ai_experience_level IS DISTINCT FROM prev_ai_experience_level) AS ids_changed FROM pairs
UNION ALL
SELECT 'ai_job_language' AS column_name, count(*) FILTER (WHERE ai_job_language IS DISTINCT FROM prev_ai_job_language) AS changes,
       count(DISTINCT id) FILTER (WHERE ai_job_language IS DISTINCT FROM prev_ai_job_language) AS ids_changed FROM pairs
UNION ALL
SELECT 'ai_work_arrangement' AS column_name, count(*) FILTER (WHERE ai_work_arrangement IS DISTINCT FROM prev_ai_work_arrangement) AS changes,
       count(DISTINCT id) FILTER (WHERE ai_work_arrangement IS DISTINCT FROM prev_ai_work_arrangement) AS ids_changed FROM pairs
UNION ALL
SELECT 'source' AS column_name, count(*) FILTER (WHERE source IS DISTINCT FROM prev_source) AS changes,
       count(DISTINCT id) FILTER (WHERE source IS DISTINCT FROM prev_source) AS ids_changed FROM pairs
