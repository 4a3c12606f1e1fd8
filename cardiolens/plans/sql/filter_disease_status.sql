-- Patients with disease.
SELECT patient_id, target FROM patients WHERE target = 1
