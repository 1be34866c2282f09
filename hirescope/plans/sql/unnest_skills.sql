SELECT job_id, unnest(skills_array) AS skill FROM skill_sets
