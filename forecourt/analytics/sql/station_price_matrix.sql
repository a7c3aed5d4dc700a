WITH latest AS (
    SELECT s_id, p_carburant, p_maj_date, p_prix
    FROM daily_prices
    WHERE p_maj_date BETWEEN '2024-02-01' AND '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) = 1
),
labelled AS (
    SELECT nom_station AS nom, marque, s_ville AS ville, s_cp AS code_postal, p_carburant, p_maj_date, p_prix
    FROM latest
    JOIN (SELECT DISTINCT s_id, s_ville, s_cp FROM daily_prices) USING (s_id)
    LEFT JOIN station_infos ON id_pdv = s_id
),
cells AS (
    SELECT nom, marque, ville, code_postal, p_carburant AS carburant, p_prix AS prix
    FROM labelled
    QUALIFY row_number() OVER (
        PARTITION BY nom, marque, ville, code_postal, p_carburant ORDER BY p_maj_date DESC, p_prix DESC
    ) = 1
)
SELECT nom, marque, ville, code_postal,
       max(prix) FILTER (carburant = 'E10') AS e10,
       max(prix) FILTER (carburant = 'E85') AS e85,
       max(prix) FILTER (carburant = 'GPLc') AS gplc,
       max(prix) FILTER (carburant = 'Gazole') AS gazole,
       max(prix) FILTER (carburant = 'SP95') AS sp95,
       max(prix) FILTER (carburant = 'SP98') AS sp98
FROM cells
GROUP BY ALL
