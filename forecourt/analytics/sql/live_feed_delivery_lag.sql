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
lags AS (
    SELECT p_maj::DATE AS p_maj_date, date_sub('minute', p_maj, min(received_at)) AS waited
    FROM valid
    WHERE p_maj BETWEEN (SELECT min(received_at) FROM feed_records) AND received_at
    GROUP BY s_id, p_carburant, p_maj
),
days AS (
    SELECT p_maj_date, count(*) AS n, list(waited ORDER BY waited) AS sorted FROM lags GROUP BY ALL
)
SELECT p_maj_date, n AS n_updates, sorted[(n + 1) // 2] AS median_minutes,
       sorted[(95 * n + 99) // 100] AS p95_minutes, sorted[n] AS max_minutes
FROM days
