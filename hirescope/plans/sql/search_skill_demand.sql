WITH m AS (
  SELECT s.search_id, p._row_id
  FROM search_profiles s
  JOIN postings p
    ON p.date_posted > timezone('UTC', s.as_of) - to_days(s.lookback_days)
   AND p.date_posted <= timezone('UTC', s.as_of)
  WHERE (s.title_filter IS NULL OR contains(lower(p.job_title), lower(s.title_filter)))
    AND (s.location_filter IS NULL OR contains(lower(p.job_location), lower(s.location_filter))))
SELECT m.search_id, j.skill, count(DISTINCT m._row_id) AS postings
FROM m JOIN joined j ON j._row_id = m._row_id
WHERE j.skill IS NOT NULL
GROUP BY ALL
