WITH updates AS (
    SELECT s_id, p_carburant, p_maj, p_maj_date, max(p_prix) AS p_prix FROM daily_prices GROUP BY ALL
),
steps AS (
    SELECT *, lag(p_maj) OVER series AS previous_maj, lag(p_prix) OVER series AS previous_prix
    FROM updates
    WINDOW series AS (PARTITION BY s_id, p_carburant ORDER BY p_maj)
),
slots AS (
    SELECT marque, isodow(p_maj)::INT AS weekday_no, hour(p_maj)::INT AS hour_no,
           count(*) FILTER (p_prix > previous_prix) AS n_rises,
           count(*) FILTER (p_prix < previous_prix) AS n_cuts
    FROM steps LEFT JOIN station_infos ON id_pdv = s_id
    WHERE p_prix <> previous_prix
    GROUP BY ALL
)
SELECT *, (n_rises + n_cuts) / sum(n_rises + n_cuts) OVER (PARTITION BY marque) AS share
FROM slots
