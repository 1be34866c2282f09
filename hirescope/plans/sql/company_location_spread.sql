WITH cities AS (
  SELECT company_name, job_location, count(*) AS n FROM postings WHERE company_name IS NOT NULL GROUP BY ALL
), tops AS (
  SELECT company_name, job_location, n, row_number() OVER (PARTITION BY company_name ORDER BY n DESC, job_location) AS place
  FROM cities WHERE job_location IS NOT NULL
)
SELECT c.company_name, CAST(sum(c.n) AS BIGINT) AS postings, count(c.job_location) AS cities,
       any_value(t.job_location) AS top_city, any_value(t.n) / sum(c.n) AS top_city_share
FROM cities c LEFT JOIN tops t ON t.company_name = c.company_name AND t.place = 1 GROUP BY c.company_name
