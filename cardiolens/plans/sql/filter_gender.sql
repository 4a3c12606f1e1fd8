-- Female patients.
SELECT patient_id, gender FROM patients WHERE gender = 'Female'
