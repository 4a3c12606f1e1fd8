-- Exams per month of examination arriving more than 30 days late.
WITH e AS (SELECT DISTINCT ON (record_id) observed_at, CAST(epoch_us(received_at) - epoch_us(observed_at) AS DOUBLE) / 86400000000.0 AS delay FROM exam_staged)
SELECT CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS exams,
       CAST(count_if(delay > 30) AS BIGINT) AS late_exams, max(delay) AS max_delay_days,
       CAST(count_if(delay > 30) AS DOUBLE) / count(*) AS late_share
FROM e GROUP BY 1 ORDER BY 1
