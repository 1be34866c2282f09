WITH first_seen AS (
  SELECT id, min(extraction_timestamp) AS fs FROM raw_postings WHERE id IS NOT NULL GROUP BY id),
per_load AS (
  SELECT _load_id, max(extraction_timestamp) AS extracted_at, count(*) AS rows,
         count(DISTINCT _row_id) AS versions, count(DISTINCT id) AS ids
  FROM raw_postings GROUP BY _load_id)
SELECT l._load_id, timezone('UTC', l.extracted_at) AS extracted_at, l.rows, l.versions, l.ids,
       (SELECT count(DISTINCT r.id) FROM raw_postings r JOIN first_seen f ON r.id = f.id
         WHERE r._load_id = l._load_id AND f.fs = l.extracted_at) AS new_ids,
       (SELECT count(*) FROM raw_skills s WHERE s._load_id = l._load_id) AS skill_rows
FROM per_load l
