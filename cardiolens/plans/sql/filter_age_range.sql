-- Patients within the age slider span.
SELECT patient_id, age FROM patients WHERE age BETWEEN 20 AND 80
