WITH exams AS (
    SELECT DISTINCT record_id, person_id, observed_at, received_at, cholesterol, resting_bp
    FROM exam_staged
),
timed AS (
    SELECT *, max(observed_at) OVER (
        PARTITION BY person_id ORDER BY received_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest
    FROM exams
),
current_exams AS (
    SELECT *,
        coalesce(cholesterol > 240 AND NOT isnan(cholesterol) AND resting_bp > 140 AND NOT isnan(resting_bp), false) AS high
    FROM timed
    WHERE latest IS NULL OR observed_at >= latest
),
followed AS (
    SELECT *, lag(high, 1, false) OVER (PARTITION BY person_id ORDER BY received_at, record_id) AS was_high
    FROM current_exams
)
SELECT record_id, person_id, observed_at, received_at, cholesterol, resting_bp
FROM followed
WHERE high AND NOT was_high
