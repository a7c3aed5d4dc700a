WITH sightings AS (
    SELECT try_cast(pdv_id AS BIGINT) AS s_id, received_at
    FROM feed_records
    WHERE regexp_full_match(pdv_id, '[0-9]{1,18}')
)
SELECT s_id, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS n_records
FROM sightings
WHERE s_id NOT IN (SELECT id_pdv FROM station_infos)
GROUP BY ALL
