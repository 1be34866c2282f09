SELECT job_id, job_title, experience_level, job_language, skills_array,
       CAST(len(skills_array) AS BIGINT) AS skill_count
FROM skill_sets
