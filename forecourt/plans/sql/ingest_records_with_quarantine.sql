WITH entries AS (
    SELECT *, unnest(prix) AS entry, generate_subscripts(prix, 1) AS entry_no FROM feed_records
),
judged AS (
    SELECT *, CASE
        WHEN '' IN (coalesce(entry.nom, ''), coalesce(entry.valeur, ''), coalesce(entry.maj, ''))
            THEN 'incomplete'
        WHEN try_cast(entry.maj AS TIMESTAMP) IS NULL
          OR NOT regexp_full_match(entry.maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN 'bad_time'
        WHEN try_cast(entry.maj AS TIMESTAMP) < feed_date
            THEN 'stale'
        WHEN NOT regexp_full_match(coalesce(pdv_id, ''), '[0-9]{1,18}')
          OR NOT regexp_full_match(entry.valeur, '-?[0-9]+(\.[0-9]+)?')
          OR NOT regexp_full_match(nullif(entry.id, ''), '[0-9]{1,18}')
          OR NOT regexp_full_match(nullif(latitude, ''), '-?[0-9]+(\.[0-9]+)?')
          OR NOT regexp_full_match(nullif(longitude, ''), '-?[0-9]+(\.[0-9]+)?')
            THEN 'bad_number'
        ELSE 'kept' END AS outcome
    FROM entries
)
SELECT record_id, entry_no::INT AS entry_no, outcome, pdv_id::BIGINT AS s_id,
       nullif(latitude, '')::DOUBLE / 100000 AS s_latitude, nullif(longitude, '')::DOUBLE / 100000 AS s_longitude,
       cp AS s_cp, pop AS s_pop, nullif(adresse[1], '') AS s_adresse, nullif(ville[1], '') AS s_ville,
       nullif(entry.id, '')::BIGINT AS p_carburant_id, entry.nom AS p_carburant,
       entry.valeur::DOUBLE AS p_prix, entry.maj::TIMESTAMP AS p_maj
FROM judged
WHERE outcome = 'kept'
UNION ALL BY NAME
SELECT record_id, entry_no::INT AS entry_no, outcome FROM judged WHERE outcome <> 'kept'
