SELECT s.search_id, p._row_id, p.job_id, p.job_title, p.job_location, p.date_posted
FROM search_profiles s
JOIN postings p
  ON p.date_posted > timezone('UTC', s.as_of) - to_days(s.lookback_days)
 AND p.date_posted <= timezone('UTC', s.as_of)
WHERE (s.title_filter IS NULL OR contains(lower(p.job_title), lower(s.title_filter)))
  AND (s.location_filter IS NULL OR contains(lower(p.job_location), lower(s.location_filter)))
