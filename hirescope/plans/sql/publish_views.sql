SELECT 'postings' AS view_name, COUNT(*) AS row_count FROM postings
UNION ALL SELECT 'skills', COUNT(*) FROM skills
UNION ALL SELECT 'company_profiles', COUNT(*) FROM profiles
UNION ALL SELECT 'daily_postings', COUNT(*) FROM daily
UNION ALL SELECT 'posting_skill_sets', COUNT(*) FROM skill_sets
