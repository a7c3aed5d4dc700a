WITH latest AS (
    SELECT s_id, p_carburant, p_maj_date, p_prix
    FROM daily_prices
    WHERE p_maj_date BETWEEN '2024-02-01' AND '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) = 1
),
versions AS (
    SELECT DISTINCT s_id, s_latitude, s_longitude, s_cp, s_pop, s_adresse, s_ville FROM daily_prices
)
SELECT p_maj_date AS price_date, nom_station AS nom, marque, s_ville AS ville, s_cp AS code_postal,
       p_carburant AS carburant, p_prix AS prix
FROM latest
JOIN versions USING (s_id)
LEFT JOIN station_infos ON id_pdv = s_id
