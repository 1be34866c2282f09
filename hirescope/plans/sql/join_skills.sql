SELECT _row_id, job_id, job_title, experience_level, job_language, skill FROM joined
