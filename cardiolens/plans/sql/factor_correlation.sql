-- Pearson correlation of every pair of factors over rows where both are present.
SELECT 'age' AS factor_a, 'resting_bp' AS factor_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND resting_bp IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND resting_bp IS NOT NULL) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND resting_bp IS NOT NULL) > 0 AND stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND resting_bp IS NOT NULL) > 0
            THEN covar_pop(CAST(age AS DOUBLE), CAST(resting_bp AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND resting_bp IS NOT NULL) / (stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND resting_bp IS NOT NULL) * stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND resting_bp IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'age' AS factor_a, 'cholesterol' AS factor_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND cholesterol IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND cholesterol IS NOT NULL) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND cholesterol IS NOT NULL) > 0 AND stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND cholesterol IS NOT NULL) > 0
            THEN covar_pop(CAST(age AS DOUBLE), CAST(cholesterol AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND cholesterol IS NOT NULL) / (stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND cholesterol IS NOT NULL) * stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND cholesterol IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'age' AS factor_a, 'max_heart_rate' AS factor_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND max_heart_rate IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND max_heart_rate IS NOT NULL) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND max_heart_rate IS NOT NULL) > 0 AND stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND max_heart_rate IS NOT NULL) > 0
            THEN covar_pop(CAST(age AS DOUBLE), CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND max_heart_rate IS NOT NULL) / (stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND max_heart_rate IS NOT NULL) * stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND max_heart_rate IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'age' AS factor_a, 'oldpeak' AS factor_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND oldpeak IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND oldpeak IS NOT NULL) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND oldpeak IS NOT NULL) > 0 AND stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND oldpeak IS NOT NULL) > 0
            THEN covar_pop(CAST(age AS DOUBLE), CAST(oldpeak AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND oldpeak IS NOT NULL) / (stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND oldpeak IS NOT NULL) * stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND oldpeak IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'age' AS factor_a, 'num_major_vessels' AS factor_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND num_major_vessels IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND num_major_vessels IS NOT NULL) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND num_major_vessels IS NOT NULL) > 0 AND stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND num_major_vessels IS NOT NULL) > 0
            THEN covar_pop(CAST(age AS DOUBLE), CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND num_major_vessels IS NOT NULL) / (stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND num_major_vessels IS NOT NULL) * stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND num_major_vessels IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'age' AS factor_a, 'target' AS factor_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) > 0 AND stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) > 0
            THEN covar_pop(CAST(age AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) / (stddev_pop(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) * stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'resting_bp' AS factor_a, 'cholesterol' AS factor_b, CAST(count(*) FILTER (WHERE resting_bp IS NOT NULL AND cholesterol IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE resting_bp IS NOT NULL AND cholesterol IS NOT NULL) >= 2 AND stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND cholesterol IS NOT NULL) > 0 AND stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND cholesterol IS NOT NULL) > 0
            THEN covar_pop(CAST(resting_bp AS DOUBLE), CAST(cholesterol AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND cholesterol IS NOT NULL) / (stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND cholesterol IS NOT NULL) * stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND cholesterol IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'resting_bp' AS factor_a, 'max_heart_rate' AS factor_b, CAST(count(*) FILTER (WHERE resting_bp IS NOT NULL AND max_heart_rate IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE resting_bp IS NOT NULL AND max_heart_rate IS NOT NULL) >= 2 AND stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND max_heart_rate IS NOT NULL) > 0 AND stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND max_heart_rate IS NOT NULL) > 0
            THEN covar_pop(CAST(resting_bp AS DOUBLE), CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND max_heart_rate IS NOT NULL) / (stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND max_heart_rate IS NOT NULL) * stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND max_heart_rate IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'resting_bp' AS factor_a, 'oldpeak' AS factor_b, CAST(count(*) FILTER (WHERE resting_bp IS NOT NULL AND oldpeak IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE resting_bp IS NOT NULL AND oldpeak IS NOT NULL) >= 2 AND stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND oldpeak IS NOT NULL) > 0 AND stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND oldpeak IS NOT NULL) > 0
            THEN covar_pop(CAST(resting_bp AS DOUBLE), CAST(oldpeak AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND oldpeak IS NOT NULL) / (stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND oldpeak IS NOT NULL) * stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND oldpeak IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'resting_bp' AS factor_a, 'num_major_vessels' AS factor_b, CAST(count(*) FILTER (WHERE resting_bp IS NOT NULL AND num_major_vessels IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE resting_bp IS NOT NULL AND num_major_vessels IS NOT NULL) >= 2 AND stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND num_major_vessels IS NOT NULL) > 0 AND stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND num_major_vessels IS NOT NULL) > 0
            THEN covar_pop(CAST(resting_bp AS DOUBLE), CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND num_major_vessels IS NOT NULL) / (stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND num_major_vessels IS NOT NULL) * stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND num_major_vessels IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'resting_bp' AS factor_a, 'target' AS factor_b, CAST(count(*) FILTER (WHERE resting_bp IS NOT NULL AND target IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE resting_bp IS NOT NULL AND target IS NOT NULL) >= 2 AND stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND target IS NOT NULL) > 0 AND stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND target IS NOT NULL) > 0
            THEN covar_pop(CAST(resting_bp AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND target IS NOT NULL) / (stddev_pop(CAST(resting_bp AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND target IS NOT NULL) * stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE resting_bp IS NOT NULL AND target IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'cholesterol' AS factor_a, 'max_heart_rate' AS factor_b, CAST(count(*) FILTER (WHERE cholesterol IS NOT NULL AND max_heart_rate IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE cholesterol IS NOT NULL AND max_heart_rate IS NOT NULL) >= 2 AND stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND max_heart_rate IS NOT NULL) > 0 AND stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND max_heart_rate IS NOT NULL) > 0
            THEN covar_pop(CAST(cholesterol AS DOUBLE), CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND max_heart_rate IS NOT NULL) / (stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND max_heart_rate IS NOT NULL) * stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND max_heart_rate IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'cholesterol' AS factor_a, 'oldpeak' AS factor_b, CAST(count(*) FILTER (WHERE cholesterol IS NOT NULL AND oldpeak IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE cholesterol IS NOT NULL AND oldpeak IS NOT NULL) >= 2 AND stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND oldpeak IS NOT NULL) > 0 AND stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND oldpeak IS NOT NULL) > 0
            THEN covar_pop(CAST(cholesterol AS DOUBLE), CAST(oldpeak AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND oldpeak IS NOT NULL) / (stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND oldpeak IS NOT NULL) * stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND oldpeak IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'cholesterol' AS factor_a, 'num_major_vessels' AS factor_b, CAST(count(*) FILTER (WHERE cholesterol IS NOT NULL AND num_major_vessels IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE cholesterol IS NOT NULL AND num_major_vessels IS NOT NULL) >= 2 AND stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND num_major_vessels IS NOT NULL) > 0 AND stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND num_major_vessels IS NOT NULL) > 0
            THEN covar_pop(CAST(cholesterol AS DOUBLE), CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND num_major_vessels IS NOT NULL) / (stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND num_major_vessels IS NOT NULL) * stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND num_major_vessels IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'cholesterol' AS factor_a, 'target' AS factor_b, CAST(count(*) FILTER (WHERE cholesterol IS NOT NULL AND target IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE cholesterol IS NOT NULL AND target IS NOT NULL) >= 2 AND stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND target IS NOT NULL) > 0 AND stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND target IS NOT NULL) > 0
            THEN covar_pop(CAST(cholesterol AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND target IS NOT NULL) / (stddev_pop(CAST(cholesterol AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND target IS NOT NULL) * stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE cholesterol IS NOT NULL AND target IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'max_heart_rate' AS factor_a, 'oldpeak' AS factor_b, CAST(count(*) FILTER (WHERE max_heart_rate IS NOT NULL AND oldpeak IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE max_heart_rate IS NOT NULL AND oldpeak IS NOT NULL) >= 2 AND stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND oldpeak IS NOT NULL) > 0 AND stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND oldpeak IS NOT NULL) > 0
            THEN covar_pop(CAST(max_heart_rate AS DOUBLE), CAST(oldpeak AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND oldpeak IS NOT NULL) / (stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND oldpeak IS NOT NULL) * stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND oldpeak IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'max_heart_rate' AS factor_a, 'num_major_vessels' AS factor_b, CAST(count(*) FILTER (WHERE max_heart_rate IS NOT NULL AND num_major_vessels IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE max_heart_rate IS NOT NULL AND num_major_vessels IS NOT NULL) >= 2 AND stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND num_major_vessels IS NOT NULL) > 0 AND stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND num_major_vessels IS NOT NULL) > 0
            THEN covar_pop(CAST(max_heart_rate AS DOUBLE), CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND num_major_vessels IS NOT NULL) / (stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND num_major_vessels IS NOT NULL) * stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND num_major_vessels IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'max_heart_rate' AS factor_a, 'target' AS factor_b, CAST(count(*) FILTER (WHERE max_heart_rate IS NOT NULL AND target IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE max_heart_rate IS NOT NULL AND target IS NOT NULL) >= 2 AND stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND target IS NOT NULL) > 0 AND stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND target IS NOT NULL) > 0
            THEN covar_pop(CAST(max_heart_rate AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND target IS NOT NULL) / (stddev_pop(CAST(max_heart_rate AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND target IS NOT NULL) * stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE max_heart_rate IS NOT NULL AND target IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'oldpeak' AS factor_a, 'num_major_vessels' AS factor_b, CAST(count(*) FILTER (WHERE oldpeak IS NOT NULL AND num_major_vessels IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE oldpeak IS NOT NULL AND num_major_vessels IS NOT NULL) >= 2 AND stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND num_major_vessels IS NOT NULL) > 0 AND stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND num_major_vessels IS NOT NULL) > 0
            THEN covar_pop(CAST(oldpeak AS DOUBLE), CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND num_major_vessels IS NOT NULL) / (stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND num_major_vessels IS NOT NULL) * stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND num_major_vessels IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'oldpeak' AS factor_a, 'target' AS factor_b, CAST(count(*) FILTER (WHERE oldpeak IS NOT NULL AND target IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE oldpeak IS NOT NULL AND target IS NOT NULL) >= 2 AND stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND target IS NOT NULL) > 0 AND stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND target IS NOT NULL) > 0
            THEN covar_pop(CAST(oldpeak AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND target IS NOT NULL) / (stddev_pop(CAST(oldpeak AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND target IS NOT NULL) * stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE oldpeak IS NOT NULL AND target IS NOT NULL)) END AS correlation
FROM patients
UNION ALL
SELECT 'num_major_vessels' AS factor_a, 'target' AS factor_b, CAST(count(*) FILTER (WHERE num_major_vessels IS NOT NULL AND target IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE num_major_vessels IS NOT NULL AND target IS NOT NULL) >= 2 AND stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE num_major_vessels IS NOT NULL AND target IS NOT NULL) > 0 AND stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE num_major_vessels IS NOT NULL AND target IS NOT NULL) > 0
            THEN covar_pop(CAST(num_major_vessels AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE num_major_vessels IS NOT NULL AND target IS NOT NULL) / (stddev_pop(CAST(num_major_vessels AS DOUBLE)) FILTER (WHERE num_major_vessels IS NOT NULL AND target IS NOT NULL) * stddev_pop(CAST(target AS DOUBLE)) FILTER (WHERE num_major_vessels IS NOT NULL AND target IS NOT NULL)) END AS correlation
FROM patients
