-- Patients within the cholesterol slider span.
SELECT patient_id, cholesterol FROM patients WHERE cholesterol BETWEEN 100 AND 400
