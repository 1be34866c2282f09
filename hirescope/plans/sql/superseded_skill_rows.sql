WITH orphans AS (
  SELECT s.* FROM skills s WHERE NOT EXISTS (SELECT 1 FROM postings p WHERE p._row_id = s._parent_row_id))
SELECT count(*) AS orphan_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM raw_postings r WHERE r._row_id = o._parent_row_id)) AS superseded_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_postings r WHERE r._row_id = o._parent_row_id)) AS stray_rows
FROM orphans o
