WITH RECURSIVE versions AS (
    SELECT DISTINCT s_id, s_latitude, s_longitude, s_cp,
           trim(regexp_replace(lower(s_adresse), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g')) AS address
    FROM daily_prices
), links AS (
    SELECT a.s_id, b.s_id AS other FROM versions AS a JOIN versions AS b USING (s_latitude, s_longitude)
    WHERE s_latitude BETWEEN 41 AND 52 AND s_longitude BETWEEN -6 AND 10
    UNION
    SELECT a.s_id, b.s_id FROM versions AS a JOIN versions AS b USING (s_cp, address) WHERE address <> ''
), reached AS (
    SELECT s_id, s_id AS member FROM versions
    UNION
    SELECT reached.s_id, links.other FROM reached JOIN links ON links.s_id = reached.member
), kept AS (
    SELECT site_id, p_carburant, p_maj, s_id, p_prix
    FROM daily_prices JOIN (SELECT s_id, min(member) AS site_id FROM reached GROUP BY s_id) USING (s_id)
    QUALIFY row_number() OVER (PARTITION BY site_id, p_carburant, p_maj ORDER BY p_prix DESC, s_id) = 1
)
SELECT site_id, p_carburant, p_maj AS valid_from, lead(p_maj) OVER series AS valid_to, s_id, p_prix,
       coalesce(lag(s_id) OVER series <> s_id, false) AS id_changed
FROM kept
WINDOW series AS (PARTITION BY site_id, p_carburant ORDER BY p_maj)
