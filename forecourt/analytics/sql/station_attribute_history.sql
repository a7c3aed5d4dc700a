WITH states AS (
    SELECT *, row(s_latitude, s_longitude, s_cp, s_pop, s_adresse, s_ville) AS state
    FROM daily_prices
    QUALIFY row_number() OVER (
        PARTITION BY s_id, p_maj
        ORDER BY s_latitude DESC, s_longitude DESC, s_cp DESC, s_pop DESC, s_adresse DESC, s_ville DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY s_id ORDER BY p_maj)
)
SELECT s_id, (row_number() OVER station)::INT AS version_no,
       s_latitude, s_longitude, s_cp, s_pop, s_adresse, s_ville,
       p_maj AS valid_from, lead(p_maj) OVER station AS valid_to
FROM changes
WINDOW station AS (PARTITION BY s_id ORDER BY p_maj)
