-- Least-squares line through the (age, cases) points of each gender.
WITH pts AS (SELECT gender, CAST(age AS DOUBLE) AS x, CAST(count_if(target = 1) AS DOUBLE) AS y FROM patients GROUP BY gender, age)
SELECT gender, CAST(count(*) AS BIGINT) AS n_points,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(y, x) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM pts GROUP BY gender
