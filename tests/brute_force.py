"""Brute-force reference implementations for logic that SQL cannot express, using different parsers from the library."""

import csv
import html
import io
import re
import zipfile
from collections.abc import Iterable
from xml.dom import minidom

import duckdb
import numpy as np
import pyarrow as pa

from forecourt.schemas import COMMUNE_NUMERIC_COLUMNS, COMMUNES
from tests.comparing import connect, read_sql

_TEXT_COLUMNS = ["pdv_id", "latitude", "longitude", "cp", "pop", "adresse", "ville"]
_ENTRY = pa.struct([(name, pa.string()) for name in ("nom", "id", "maj", "valeur")])
_STATIONS_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        **dict.fromkeys(_TEXT_COLUMNS, pa.string()),
        "prix": pa.list_(_ENTRY),
    }
)
_CHILDREN_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        **dict.fromkeys(["pdv_id", "tag", "text", "nom", "debut", "fin"], pa.string()),
    }
)
_OUTCOMES_SCHEMA = pa.schema([("archive_id", pa.int64()), ("outcome", pa.string())])
_DETAILS_SCHEMA = pa.schema(
    [("fetch_id", pa.int64()), ("nom_station", pa.string()), ("marque", pa.string())]
)

_ARCHIVE_VIEWS = """
CREATE VIEW xml_entries AS
SELECT *, coalesce(nom <> '' AND valeur <> '' AND maj <> '', false) AS complete,
       try_cast(maj AS TIMESTAMP) AS p_maj
FROM (SELECT * EXCLUDE prix, unnest(prix, recursive := true) FROM xml_stations) JOIN feed_archives USING (archive_id);

CREATE VIEW xml_prices AS
SELECT archive_id, feed_kind, feed_date, pdv_id::BIGINT AS s_id,
       try_cast(latitude AS DOUBLE) / 100000 AS s_latitude, try_cast(longitude AS DOUBLE) / 100000 AS s_longitude,
       cp AS s_cp, pop AS s_pop, adresse AS s_adresse, ville AS s_ville,
       try_cast(id AS BIGINT) AS p_carburant_id, nom AS p_carburant, try_cast(valeur AS DOUBLE) AS p_prix,
       p_maj, p_maj::DATE AS p_maj_date, year(p_maj) AS p_year, month(p_maj) AS p_month, day(p_maj) AS p_day
FROM xml_entries
WHERE complete AND p_maj >= feed_date;

CREATE VIEW backfilled AS
SELECT * EXCLUDE (archive_id, feed_kind, feed_date) FROM xml_prices
WHERE feed_kind = 'annee' AND year(feed_date) IN (2023, 2024);

CREATE VIEW reloaded AS
SELECT * EXCLUDE (archive_id, feed_kind, feed_date, first_day)
FROM xml_prices, (SELECT max(least(p_maj_date, DATE '2024-03-03')) - 1 AS first_day FROM daily_prices)
WHERE feed_date >= first_day
  AND (feed_kind = 'jour' AND feed_date < '2024-03-03' OR feed_kind = 'instantane' AND feed_date = '2024-03-03');

CREATE VIEW refreshed AS
SELECT * FROM daily_prices ANTI JOIN reloaded USING (p_maj_date) UNION ALL SELECT * FROM reloaded;

CREATE VIEW scraped AS
SELECT s_id AS id_pdv, nom_station, marque, fetched_at AS date_scraping
FROM station_pages JOIN page_details USING (fetch_id)
QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY fetched_at DESC, fetch_id DESC) = 1 AND marque IS NOT NULL;

CREATE MACRO strict_time(text) AS
if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3])(:[0-9]{2}){2}'),
   try_cast(text AS TIMESTAMP), NULL);

CREATE VIEW stock_outs AS
WITH elements AS (
    SELECT try_cast(pdv_id AS BIGINT) AS s_id, nom AS p_carburant, strict_time(debut) AS since, strict_time(fin) AS ends
    FROM xml_children
    WHERE tag = 'rupture' AND regexp_full_match(pdv_id, '[0-9]{1,18}') AND nom <> ''
      AND (coalesce(fin, '') = '' OR strict_time(fin) IS NOT NULL)
), notices AS (
    SELECT s_id, p_carburant, since, coalesce(max(ends), 'infinity') AS until
    FROM elements GROUP BY s_id, p_carburant, since HAVING until > since
), marked AS (
    SELECT *, since <= max(until) OVER (
        PARTITION BY s_id, p_carburant ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) IS NOT TRUE AS opens
    FROM notices
)
SELECT s_id, p_carburant, min(since) AS out_from, nullif(max(until), 'infinity') AS out_until, count(*) AS n_notices
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY s_id, p_carburant ORDER BY since) AS period FROM marked)
GROUP BY s_id, p_carburant, period;
"""

# Reference SQL keyed by query name, run against the views that `connect_with_contents` creates.
EXPECTED = {
    "backfill_price_history": "FROM backfilled",
    "refresh_daily_prices": "FROM refreshed",
    "stream_feed_archives": "SELECT * EXCLUDE (feed_kind, feed_date) FROM xml_prices WHERE feed_kind <> 'annee'",
    "scan_feed_stations": "SELECT * EXCLUDE prix, len(prix) AS n_entries FROM xml_stations",
    "fuel_stock_outs": "FROM stock_outs",
    "fuel_shortage_by_department": """
        WITH selling AS (
            SELECT DISTINCT s_id, p_carburant, p_maj_date + age::INT AS stock_date
            FROM daily_prices, range(31) AS r(age)
        ), departments AS (
            SELECT s_id, first(s_cp[:2] ORDER BY p_maj DESC, s_cp DESC) FILTER (s_cp IS NOT NULL) AS department
            FROM daily_prices GROUP BY s_id
        ), judged AS (
            SELECT *, EXISTS (
                FROM stock_outs AS o
                WHERE o.s_id = s.s_id AND o.p_carburant = s.p_carburant AND out_from <= stock_date + TIME '12:00'
                  AND coalesce(out_until, 'infinity') > stock_date + TIME '12:00'
            ) AS is_out
            FROM selling AS s
        )
        SELECT stock_date, department, p_carburant, count(*) AS n_stations, count_if(is_out) AS n_out,
               n_out / n_stations AS out_share
        FROM judged JOIN departments USING (s_id)
        WHERE stock_date <= (SELECT max(p_maj_date) FROM daily_prices)
        GROUP BY stock_date, department, p_carburant
    """,
    "station_services": """
        WITH seen AS (
            SELECT try_cast(pdv_id AS BIGINT) AS s_id, tag, text, feed_date,
                   max(feed_date) OVER (PARTITION BY s_id) AS last_seen
            FROM xml_children JOIN feed_archives USING (archive_id) WHERE regexp_full_match(pdv_id, '[0-9]{1,18}')
        )
        SELECT s_id, text AS service, min(feed_date) AS first_listed, max(feed_date) AS last_listed,
               bool_or(feed_date = last_seen) AS is_current
        FROM seen WHERE tag = 'service' AND text <> '' GROUP BY ALL
    """,
    "plan_download_retries": """
        SELECT url, feed_kind, feed_date, count(*) OVER attempts AS n_attempts, fetched_at AS last_fetched_at,
               http_status AS last_http_status, outcome AS last_outcome
        FROM feed_archives JOIN outcomes USING (archive_id)
        WINDOW attempts AS (PARTITION BY url, feed_kind, feed_date)
        QUALIFY NOT bool_or(outcome = 'ok') OVER attempts
            AND row_number() OVER (attempts ORDER BY fetched_at DESC, archive_id DESC) = 1
    """,
    "update_daily_averages": """
        SELECT p_maj_date, p_carburant, count(*) AS n_updates, avg(p_prix) AS prix,
               p_maj_date IN (SELECT p_maj_date FROM reloaded) AS replaced
        FROM refreshed GROUP BY p_maj_date, p_carburant
    """,
    "feed_quality_report": """
        WITH things AS (
            SELECT archive_id, 'attempt' AS kind FROM feed_archives
            UNION ALL SELECT archive_id, 'usable' FROM outcomes WHERE outcome = 'ok'
            UNION ALL SELECT archive_id, 'station' FROM xml_stations
            UNION ALL SELECT archive_id, if(complete, if(p_maj < feed_date, 'stale', 'kept'), 'incomplete')
                      FROM xml_entries
        )
        SELECT feed_kind, feed_date, count_if(kind = 'attempt') AS n_attempts,
               count_if(kind = 'usable') AS n_usable, count_if(kind = 'station') AS n_stations,
               count_if(kind IN ('incomplete', 'stale', 'kept')) AS n_entries,
               count_if(kind = 'incomplete') AS n_incomplete, count_if(kind = 'stale') AS n_stale,
               count_if(kind = 'kept') AS n_kept
        FROM things JOIN feed_archives USING (archive_id) GROUP BY ALL
    """,
    "reconcile_yearly_archives": """
        WITH archived AS (
            SELECT s_id, p_carburant, p_maj, max(p_prix) AS a FROM xml_prices WHERE feed_kind = 'annee' GROUP BY ALL
        ), in_lake AS (SELECT s_id, p_carburant, p_maj, max(p_prix) AS b FROM daily_prices GROUP BY ALL)
        SELECT s_id, date_trunc('month', p_maj)::DATE AS month_start, count(a + b) AS n_both,
               count_if(b IS NULL) AS n_archive_only, count_if(a IS NULL) AS n_lake_only,
               count(*) FILTER (a <> b) AS n_price_conflicts
        FROM archived FULL JOIN in_lake USING (s_id, p_carburant, p_maj)
        WHERE p_maj::DATE >= (SELECT min(p_maj_date) FROM daily_prices)
          AND p_maj::DATE <= (SELECT max(p_maj_date) FROM daily_prices)
          AND [s_id, year(p_maj)] IN (SELECT [s_id, year(p_maj)] FROM archived)
        GROUP BY ALL
    """,
    "extract_station_details": """
        SELECT fetch_id, s_id, nom_station, marque, marque IS NOT NULL AS ok
        FROM station_pages JOIN page_details USING (fetch_id)
    """,
    "update_station_infos": f"""
        FROM station_infos UNION ALL
        FROM scraped WHERE id_pdv IN (SELECT s_id FROM ({read_sql("plan_station_page_requests")}))
    """,
    "upsert_station_infos": """
        WITH changed AS (
            SELECT s.*, if(i.id_pdv IS NULL, 'inserted', 'updated') AS change_kind
            FROM scraped AS s LEFT JOIN station_infos AS i ON i.id_pdv = s.id_pdv
            WHERE i.id_pdv IS NULL
               OR s.date_scraping > i.date_scraping AND (s.nom_station, s.marque) <> (i.nom_station, i.marque)
        )
        FROM changed UNION ALL SELECT *, 'unchanged' FROM station_infos ANTI JOIN changed USING (id_pdv)
    """,
}


def read_first_member(
    status: int | None, payload: bytes | None
) -> tuple[str, str | None, bytes | None]:
    if status is None or status >= 400:
        return "failed", None, None
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
        names = archive.namelist()
        return (
            ("ok", names[0], archive.read(names[0])) if names else ("empty", None, None)
        )
    except zipfile.BadZipFile:
        return "corrupt", None, None


def parse_stations(document: bytes) -> list[dict]:
    stations = []
    for element in minidom.parseString(document).getElementsByTagName("pdv"):
        station = dict(element.attributes.items())
        station.update(pdv_id=station.get("id"), prix=[])
        for child in element.childNodes:
            if child.nodeName == "prix":
                station["prix"].append(dict(child.attributes.items()))
            elif child.nodeName in ("adresse", "ville"):
                station.setdefault(
                    child.nodeName, child.firstChild.data if child.firstChild else None
                )
        stations.append(station)
    return stations


def parse_station_elements(document: bytes) -> list[dict]:
    """Return one row for each station, stock-out notice and service in a feed."""

    def find_children(parent, name: str) -> list:
        return [child for child in parent.childNodes if child.nodeName == name]

    rows = []
    for station in minidom.parseString(document).getElementsByTagName("pdv"):
        services = [
            service
            for group in find_children(station, "services")
            for service in find_children(group, "service")
        ]
        for element in (station, *find_children(station, "rupture"), *services):
            text = "".join(node.data for node in find_children(element, "#text"))
            fields = {
                "pdv_id": station.getAttribute("id"),
                "tag": element.tagName,
                "text": text,
            }
            rows.append(dict(element.attributes.items()) | fields)
    return rows


def parse_page_details(page: str) -> dict:
    """Extract the station name and brand with regular expressions, which suffice for the test page layouts."""
    page = re.sub(r"(?s)<!--.*?-->|<script>.*?</script>", "", page)
    name_match = re.search(
        r"""(?is)<p [^>]*class=(?:["'](?:[^"']* )?)?fr-h2(?=[ "'>])[^>]*>(.*?)</p>""",
        page,
    )
    brand_match = re.search(
        r"<(?i:strong)[^>]*>[^<]*Marque[^<]*</(?i:strong)>([^<]*)(<\w)?", page
    )
    if brand_match and not brand_match[1] and brand_match[2]:
        return {}
    name_parts = re.split("<[^>]*>", name_match[1]) if name_match else ["N/A"]
    brand = (
        html.unescape(brand_match[1]).replace(":", "").strip()
        if brand_match and brand_match[1]
        else "Indépendant"
    )
    return {
        "nom_station": "".join(html.unescape(part).strip() for part in name_parts),
        "marque": brand,
    }


def connect_with_contents(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a connection with views of the source tables, the parsed archives and pages, and the expected load results."""
    connection = connect(data_dir)
    outcomes, stations, children = [], [], []
    for download in connection.sql(
        "SELECT http_status, payload FROM shortage_archives"
    ).fetchall():
        outcome, _, document = read_first_member(*download)
        children += parse_station_elements(document) if outcome == "ok" else []
    downloads = connection.sql(
        "SELECT archive_id, http_status, payload FROM feed_archives"
    )
    for archive_id, status, payload in downloads.fetchall():
        outcome, _, document = read_first_member(status, payload)
        outcomes.append({"archive_id": archive_id, "outcome": outcome})
        if outcome == "ok":
            stations += [
                station | {"archive_id": archive_id}
                for station in parse_stations(document)
            ]
            children += [
                child | {"archive_id": archive_id}
                for child in parse_station_elements(document)
            ]
    pages = connection.sql(
        "SELECT fetch_id, html FROM station_pages WHERE http_status = 200 AND html IS NOT NULL"
    )
    details = [
        {"fetch_id": fetch_id, **parse_page_details(page)}
        for fetch_id, page in pages.fetchall()
    ]
    connection.register("outcomes", pa.Table.from_pylist(outcomes, _OUTCOMES_SCHEMA))
    connection.register(
        "xml_stations", pa.Table.from_pylist(stations, _STATIONS_SCHEMA)
    )
    connection.register(
        "xml_children", pa.Table.from_pylist(children, _CHILDREN_SCHEMA)
    )
    connection.register("page_details", pa.Table.from_pylist(details, _DETAILS_SCHEMA))
    connection.execute(_ARCHIVE_VIEWS)
    return connection


def read_commune_rows(data_dir: str) -> list[tuple]:
    texts = connect(data_dir).sql("SELECT csv_text FROM commune_files").fetchall()
    columns = COMMUNES.names
    return [
        tuple(
            (
                float(row[name])
                if row[name] and name in COMMUNE_NUMERIC_COLUMNS
                else row[name] or None
            )
            for name in columns
        )
        for (text,) in texts
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def pairwise_distances_km(positions: Iterable[tuple[float, float]]) -> np.ndarray:
    lat, lon = np.radians(np.array(list(positions)).reshape(-1, 2)).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return each node with the minimum node ID and the size of its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def compute_local_markets(data_dir: str) -> list[tuple[int, int, int]]:
    latest_positions_sql = """
        SELECT s_id, max((p_maj, s_latitude, s_longitude)) FROM daily_prices
        WHERE s_latitude BETWEEN 41 AND 52 AND s_longitude BETWEEN -6 AND 10 GROUP BY s_id
    """
    positions = {
        s_id: latest[1:]
        for s_id, latest in connect(data_dir).sql(latest_positions_sql).fetchall()
    }
    ids = list(positions)
    return find_connected_components(
        ids,
        [
            (ids[i], ids[j])
            for i, j in np.argwhere(pairwise_distances_km(positions.values()) <= 1)
        ],
    )
