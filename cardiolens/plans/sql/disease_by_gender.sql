-- Cases per gender and their percent of all cases; null percent without cases.
WITH g AS (SELECT gender, count_if(target = 1) AS n FROM patients GROUP BY gender)
SELECT gender, CAST(n AS BIGINT) AS disease_count,
       CASE WHEN sum(n) OVER () > 0 THEN CAST((20000 * CAST(n AS HUGEINT) + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 END AS percentage
FROM g
