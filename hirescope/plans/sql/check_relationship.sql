SELECT s._parent_row_id, s._position, s.value, s._load_id
FROM raw_skills s
WHERE s._parent_row_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_postings p WHERE p._row_id = s._parent_row_id)
