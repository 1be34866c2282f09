SELECT month_start, monthly_job_count, days_with_data, prev_month_count,
       CAST(monthly_job_count - prev_month_count AS DOUBLE) / prev_month_count * 100 AS mom_percent_change
FROM (
  SELECT *, lag(monthly_job_count) OVER (ORDER BY month_start ASC NULLS FIRST) AS prev_month_count
  FROM monthly)
