SELECT 'job_id' AS column_name, count(*) FILTER (WHERE l.id IS NOT NULL AND p.job_id IS NULL) AS failures
FROM latest l JOIN postings p USING (_row_id)
UNION ALL SELECT 'date_posted', count(*) FILTER (WHERE l.date_posted IS NOT NULL AND p.date_posted IS NULL)
FROM latest l JOIN postings p USING (_row_id)
UNION ALL SELECT 'company_size', count(*) FILTER (WHERE l.linkedin_org_employees IS NOT NULL AND p.company_size IS NULL)
FROM latest l JOIN postings p USING (_row_id)
UNION ALL SELECT 'company_followers', count(*) FILTER (WHERE l.linkedin_org_followers IS NOT NULL AND p.company_followers IS NULL)
FROM latest l JOIN postings p USING (_row_id)
UNION ALL SELECT 'direct_apply', count(*) FILTER (WHERE l.directapply IS NOT NULL AND p.direct_apply IS NULL)
FROM latest l JOIN postings p USING (_row_id)
