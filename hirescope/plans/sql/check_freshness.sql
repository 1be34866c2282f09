SELECT timezone('UTC', max(extraction_timestamp)) AS as_of, max(ts) AS latest,
       (epoch_us(timezone('UTC', max(extraction_timestamp))) - epoch_us(max(ts))) / 3.6e9 AS age_hours,
       CASE WHEN max(ts) IS NULL THEN 'error'
            WHEN (epoch_us(timezone('UTC', max(extraction_timestamp))) - epoch_us(max(ts))) / 3.6e9 <= 48 THEN 'pass'
            WHEN (epoch_us(timezone('UTC', max(extraction_timestamp))) - epoch_us(max(ts))) / 3.6e9 <= 72 THEN 'warn'
            ELSE 'error' END AS status
FROM parsed
