SELECT lower(regexp_replace(skill, '^\s+|\s+$', '', 'g')) AS folded,
       list_sort(list_distinct(list(skill))) AS variants,
       count(DISTINCT _row_id) AS postings
FROM joined WHERE skill IS NOT NULL GROUP BY 1
