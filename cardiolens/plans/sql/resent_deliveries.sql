-- Feed files delivered more than once.
WITH d AS (SELECT batch_file, received_at, count(*) AS lines FROM exam_feed GROUP BY batch_file, received_at)
SELECT batch_file, CAST(count(*) AS BIGINT) AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CAST(min(lines) AS BIGINT) AS min_lines, CAST(max(lines) AS BIGINT) AS max_lines,
       CAST(epoch_us(max(received_at)) - epoch_us(min(received_at)) AS DOUBLE) / 86400000000.0 AS days_apart
FROM d GROUP BY batch_file HAVING count(*) > 1
