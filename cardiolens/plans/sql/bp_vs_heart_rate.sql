-- One scatter point per patient.
SELECT patient_id, resting_bp, max_heart_rate, target AS has_disease, age FROM patients
