WITH current_prices AS (
    SELECT s_id, p_carburant, p_maj, p_prix, s_cp
    FROM daily_prices
    WHERE p_maj_date >= '2024-02-01' AND p_prix > 0
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC, s_cp DESC) = 1
),
densities AS (
    SELECT code_postal, 100 * sum(population) / sum(superficie_hectare) AS density
    FROM communes
    WHERE population IS NOT NULL AND superficie_hectare > 0
    GROUP BY ALL
)
SELECT CASE WHEN density < 100 THEN 'rural'
            WHEN density < 500 THEN 'town'
            WHEN density >= 500 THEN 'urban'
            ELSE 'unknown' END AS density_band,
       p_carburant, count(*) AS n_stations, avg(p_prix) AS mean_price
FROM current_prices LEFT JOIN densities ON code_postal = s_cp
GROUP BY ALL
