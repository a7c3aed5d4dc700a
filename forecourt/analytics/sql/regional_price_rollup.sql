WITH areas AS (
    SELECT * FROM communes QUALIFY row_number() OVER (PARTITION BY code_postal ORDER BY code_insee) = 1
),
placed AS (
    SELECT date_trunc('month', p_maj_date)::DATE AS month_start, p_carburant, s_id, p_prix,
           coalesce(reg_nom, 'unknown') AS reg_nom, coalesce(dep_code, 'unknown') AS dep_code
    FROM daily_prices LEFT JOIN areas ON code_postal = s_cp
)
SELECT month_start, p_carburant,
       CASE grouping(reg_nom, dep_code) WHEN 0 THEN 'department' WHEN 1 THEN 'region' ELSE 'country' END
           AS area_level,
       reg_nom, dep_code, count(*) AS n_updates, count(DISTINCT s_id) AS n_stations, avg(p_prix) AS mean_price
FROM placed
GROUP BY month_start, p_carburant, ROLLUP (reg_nom, dep_code)
