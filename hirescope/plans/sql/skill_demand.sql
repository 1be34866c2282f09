SELECT skill, count(job_id) AS jobs
FROM (SELECT job_id, unnest(skills_array) AS skill FROM skill_sets)
GROUP BY skill
