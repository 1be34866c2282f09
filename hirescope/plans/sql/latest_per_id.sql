SELECT _row_id, _load_id, id, title, date_posted, organization, linkedin_org_employees, linkedin_org_url,
       linkedin_org_industry, linkedin_org_followers, employment_type, seniority, directapply, url,
       location_city, ai_experience_level, ai_job_language, ai_work_arrangement, source,
       timezone('UTC', extraction_timestamp) AS extraction_timestamp, job_search_title, job_search_location
FROM latest
