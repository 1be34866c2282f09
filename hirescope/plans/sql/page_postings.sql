WITH m AS (
  SELECT s.search_id, s.page_limit, s.page_offset, p._row_id, p.job_id, p.job_title, p.date_posted
  FROM search_profiles s
  JOIN postings p
    ON p.date_posted > timezone('UTC', s.as_of) - to_days(s.lookback_days)
   AND p.date_posted <= timezone('UTC', s.as_of)
  WHERE (s.title_filter IS NULL OR contains(lower(p.job_title), lower(s.title_filter)))
    AND (s.location_filter IS NULL OR contains(lower(p.job_location), lower(s.location_filter)))),
r AS (
  SELECT *, row_number() OVER (PARTITION BY search_id
    ORDER BY date_posted DESC, job_id ASC NULLS LAST, _row_id ASC) AS position FROM m)
SELECT search_id, position, _row_id, job_id, job_title, date_posted
FROM r WHERE position > page_offset AND position <= page_offset + page_limit
