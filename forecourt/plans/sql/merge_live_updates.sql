WITH entries AS (
    SELECT *, unnest(prix) AS entry, generate_subscripts(prix, 1) AS entry_no FROM feed_records
),
valid AS (
    SELECT try_cast(pdv_id AS BIGINT) AS s_id, entry.nom AS p_carburant,
           try_cast(entry.maj AS TIMESTAMP) AS p_maj, try_cast(entry.valeur AS DOUBLE) AS p_prix, received_at
    FROM entries
    WHERE entry.nom <> ''
      AND regexp_full_match(pdv_id, '[0-9]{1,18}')
      AND regexp_full_match(entry.valeur, '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(entry.maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND p_maj IS NOT NULL
),
polled AS (
    SELECT * FROM valid
    WHERE p_maj <= received_at
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant, p_maj ORDER BY received_at DESC, p_prix DESC) = 1
)
SELECT s_id, p_carburant, p_maj, p_prix, false AS inserted FROM daily_prices
UNION ALL
SELECT s_id, p_carburant, p_maj, p_prix, true
FROM polled ANTI JOIN daily_prices USING (s_id, p_carburant, p_maj)
