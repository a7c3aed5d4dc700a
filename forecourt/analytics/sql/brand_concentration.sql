WITH stations AS (
    SELECT s_id, s_cp[:2] AS department, nullif(nullif(marque, ''), 'Indépendant') AS brand
    FROM daily_prices LEFT JOIN station_infos ON id_pdv = s_id
    WHERE p_maj_date >= '2024-02-01' AND s_cp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY p_maj DESC, s_cp DESC) = 1
),
owners AS (
    SELECT department, brand, if(brand IS NULL, s_id, NULL) AS lone_station, count(*) AS n
    FROM stations
    GROUP BY ALL
)
SELECT department, sum(n)::BIGINT AS n_stations, count(*) AS n_owners, 10000 * sum(share * share) AS hhi,
       first(brand ORDER BY n DESC, brand) FILTER (brand IS NOT NULL) AS top_marque
FROM (SELECT *, n / sum(n) OVER (PARTITION BY department) AS share FROM owners)
GROUP BY ALL
