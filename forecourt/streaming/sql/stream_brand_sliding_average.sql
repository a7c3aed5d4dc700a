WITH periods AS (
    SELECT s_id, p_carburant, p_prix, p_maj_date - unnest(range(7))::INT AS first_day FROM daily_prices
)
SELECT first_day, marque, p_carburant, first_day + 6 AS last_day, count(*) AS n_updates,
       avg(p_prix) AS mean_price
FROM periods LEFT JOIN station_infos ON id_pdv = s_id
GROUP BY ALL
