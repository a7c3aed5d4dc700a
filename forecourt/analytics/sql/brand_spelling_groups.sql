WITH spellings AS (
    SELECT marque, regexp_replace(lower(strip_accents(marque)), '[^a-z0-9]', '', 'g') AS brand_key,
           count(*) AS n_stations
    FROM station_infos
    GROUP BY ALL
)
SELECT marque, brand_key,
       CASE WHEN brand_key <> ''
            THEN first(marque) OVER (PARTITION BY brand_key ORDER BY n_stations DESC, marque)
       END AS standard_marque,
       n_stations
FROM spellings
