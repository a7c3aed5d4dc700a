WITH versions AS (
    SELECT DISTINCT s_id, s_latitude, s_longitude, s_cp, s_pop, s_adresse, s_ville FROM daily_prices
)
SELECT v.*, nom_station AS nom, marque
FROM versions AS v (id, lat, lng, cp, pop, adresse, ville)
LEFT JOIN station_infos ON id_pdv = id
