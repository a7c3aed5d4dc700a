WITH current_prices AS (
    SELECT s_id, p_carburant, p_maj, p_prix, s_cp
    FROM daily_prices
    WHERE p_maj_date >= '2024-02-01' AND p_prix > 0
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC, s_cp DESC) = 1
)
SELECT s_cp[:2] AS department, p_carburant,
       (row_number() OVER (PARTITION BY department, p_carburant ORDER BY p_prix, s_id))::INT AS price_rank,
       s_id, p_prix, p_maj, nom_station AS nom, marque
FROM current_prices LEFT JOIN station_infos ON id_pdv = s_id
WHERE s_cp IS NOT NULL
QUALIFY price_rank <= 5
