WITH days AS (
    SELECT s_cp[:2] AS department, p_carburant, p_maj_date, avg(p_prix) AS day_mean
    FROM daily_prices
    GROUP BY ALL
)
SELECT d.department, d.p_carburant, d.p_maj_date, d.day_mean,
       avg(e.day_mean) FILTER (e.p_maj_date > d.p_maj_date - 7) AS mean_7d,
       avg(e.day_mean) AS mean_30d, count(*) AS n_days_30d
FROM days AS d
JOIN days AS e
  ON e.department IS NOT DISTINCT FROM d.department AND e.p_carburant = d.p_carburant
 AND e.p_maj_date BETWEEN d.p_maj_date - 29 AND d.p_maj_date
GROUP BY ALL
