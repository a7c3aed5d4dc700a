WITH positions AS (
    SELECT s_id, s_latitude AS lat, s_longitude AS lng
    FROM daily_prices
    WHERE s_latitude BETWEEN 41 AND 52 AND s_longitude BETWEEN -6 AND 10
    QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY p_maj DESC, lat DESC, lng DESC) = 1
),
current_prices AS (
    SELECT s_id, p_carburant, p_maj, p_prix, s_cp
    FROM daily_prices
    WHERE p_maj_date >= '2024-02-01' AND p_prix > 0
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC, s_cp DESC) = 1
)
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
       floor(lng * cells_per_degree)::INT AS cell_x, p_carburant,
       count(*) AS n_stations, min(p_prix) AS min_price, avg(p_prix) AS mean_price
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM positions JOIN current_prices USING (s_id))
GROUP BY ALL
