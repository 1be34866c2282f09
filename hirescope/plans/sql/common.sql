-- Staging rules shared by every reference statement: strict casts, latest
-- version per raw id, staged skills, their join, skill sets and profiles.
parsed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(r.date_posted,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN TRY_CAST(regexp_replace(r.date_posted, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
        - to_minutes(CASE WHEN regexp_matches(r.date_posted, '[+-][0-9]{2}:[0-9]{2}$')
            THEN (CASE WHEN substr(r.date_posted, -6, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(r.date_posted, -5, 2) AS BIGINT) * 60 + CAST(substr(r.date_posted, -2, 2) AS BIGINT))
            ELSE 0 END)
    END AS ts
  FROM raw_postings r
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY ts DESC NULLS LAST, extraction_timestamp DESC NULLS LAST, _row_id DESC NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1
),
postings AS (
  SELECT
    CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(id, '[+-]?[0-9]+') AS BIGINT) END AS job_id,
    title AS job_title,
    ts AS date_posted,
    organization AS company_name,
    CASE WHEN regexp_full_match(linkedin_org_employees, '\s*[+-]?[0-9]+\s*')
      THEN TRY_CAST(regexp_extract(linkedin_org_employees, '[+-]?[0-9]+') AS BIGINT) END AS company_size,
    linkedin_org_industry AS company_industry,
    linkedin_org_url AS company_url,
    CASE WHEN regexp_full_match(linkedin_org_followers, '\s*[+-]?[0-9]+\s*')
      THEN TRY_CAST(regexp_extract(linkedin_org_followers, '[+-]?[0-9]+') AS BIGINT) END AS company_followers,
    employment_type,
    seniority AS seniority_level,
    CASE lower(directapply) WHEN 'true' THEN true WHEN 'false' THEN false END AS direct_apply,
    url AS job_url,
    location_city AS job_location,
    ai_experience_level AS experience_level,
    ai_job_language AS job_language,
    ai_work_arrangement AS work_arrangement,
    _row_id
  FROM latest
),
skills AS (
  SELECT CAST(value AS VARCHAR) AS skill, _parent_row_id FROM raw_skills WHERE _parent_row_id IS NOT NULL
),
joined AS (
  SELECT p._row_id, p.job_id, p.job_title, p.experience_level, p.job_language, s.skill,
         p.date_posted, p.company_industry
  FROM postings p JOIN skills s ON p._row_id = s._parent_row_id
),
skill_sets AS (
  SELECT job_id, job_title, experience_level, job_language,
         coalesce(list_sort(list_distinct(list(skill) FILTER (WHERE skill IS NOT NULL))), []) AS skills_array
  FROM joined GROUP BY ALL
),
profiles AS (
  SELECT company_name, company_industry, company_url, company_size, company_followers,
         count(DISTINCT job_id) AS job_posting_count,
         min(date_posted) AS first_job_posted_date, max(date_posted) AS latest_job_posted_date
  FROM postings GROUP BY ALL
),
daily AS (
  SELECT CAST(date_posted AS DATE) AS posting_date, count(*) AS daily_job_count,
         count(DISTINCT company_name) AS distinct_companies
  FROM postings GROUP BY ALL
),
monthly AS (
  SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month_start,
         CAST(sum(daily_job_count) AS BIGINT) AS monthly_job_count,
         count(posting_date) AS days_with_data
  FROM daily GROUP BY ALL
)
