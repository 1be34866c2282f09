SELECT job_id, count(*) AS n_records FROM postings WHERE job_id IS NOT NULL
GROUP BY job_id HAVING count(*) > 1
