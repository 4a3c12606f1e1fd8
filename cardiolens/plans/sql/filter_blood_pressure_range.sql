-- Patients within the blood pressure slider span.
SELECT patient_id, resting_bp FROM patients WHERE resting_bp BETWEEN 80 AND 200
