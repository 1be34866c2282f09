SELECT 'daily_postings' AS report,
       row_number() OVER (ORDER BY posting_date ASC NULLS LAST) AS position,
       CAST(posting_date AS VARCHAR) AS key_text, daily_job_count AS value
FROM daily
UNION ALL
SELECT 'monthly_trends', row_number() OVER (ORDER BY month_start DESC NULLS LAST),
       CAST(month_start AS VARCHAR), monthly_job_count
FROM monthly
UNION ALL
SELECT 'industry_summary', row_number() OVER (ORDER BY company_count DESC, company_industry ASC NULLS LAST),
       company_industry, company_count
FROM (SELECT company_industry, count(DISTINCT company_name) AS company_count FROM profiles GROUP BY 1)
UNION ALL
SELECT 'skill_demand', row_number() OVER (ORDER BY jobs DESC, skill ASC NULLS LAST), skill, jobs
FROM (SELECT skill, count(job_id) AS jobs FROM (SELECT job_id, unnest(skills_array) AS skill FROM skill_sets) GROUP BY skill)
