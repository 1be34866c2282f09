SELECT employment_type, seniority_level, work_arrangement, count(*) AS postings,
       count(*) FILTER (WHERE direct_apply) AS direct_apply_rows
FROM postings GROUP BY ALL
