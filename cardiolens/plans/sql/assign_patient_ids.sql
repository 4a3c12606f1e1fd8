-- Dense ids for staged rows in arrival order after the highest existing id.
SELECT CAST(row_number() OVER (ORDER BY received_at, record_id) + (SELECT coalesce(max(patient_id), 0) FROM patients) AS BIGINT) AS patient_id,
       record_id, received_at
FROM exam_staged
