SELECT raw_temp_c, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM readings
WHERE raw_temp_c IS NOT NULL
GROUP BY raw_temp_c
QUALIFY approx_rows * 500 >= total_rows
