-- Cases at each year of age, per gender.
SELECT gender, age, CAST(count_if(target = 1) AS BIGINT) AS disease_count FROM patients GROUP BY gender, age
