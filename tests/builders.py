"""Builders for synthetic input rows, feeds and tables."""

import io
import zipfile
from datetime import date, datetime
from itertools import count
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.sources.tables import TABLE_SCHEMAS

_ids = count(1)


def at(time: str | datetime) -> datetime:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def price(
    s_id: int,
    time: str | datetime,
    p_prix: float = 1.8,
    fuel: str = "Gazole",
    **station_fields,
) -> dict:
    timestamp = at(time)
    date_fields = {
        "p_maj_date": timestamp.date(),
        "p_year": timestamp.year,
        "p_month": timestamp.month,
        "p_day": timestamp.day,
    }
    return {
        "s_id": s_id,
        "p_carburant": fuel,
        "p_prix": p_prix,
        "p_maj": timestamp,
        **date_fields,
        **station_fields,
    }


def info(
    s_id: int,
    brand: str = "Acme",
    name: str = "Relais",
    scraped: str = "2024-01-31 12:00",
) -> dict:
    return {
        "id_pdv": s_id,
        "nom_station": name,
        "marque": brand,
        "date_scraping": at(scraped),
    }


def station_html(name: str, brand: str) -> str:
    return f'<main><p class="fr-h2">{name}</p><p><strong>Marque</strong> : {brand}</p></main>'


def page(
    s_id: int,
    html: str | None,
    fetched: str = "2024-03-03 08:00",
    status: int | None = 200,
) -> dict:
    return {
        "fetch_id": next(_ids),
        "s_id": s_id,
        "fetched_at": at(fetched),
        "http_status": status,
        "html": html,
    }


def entry(
    maj: str | None,
    valeur: str | None = "1.800",
    nom: str | None = "Gazole",
    id: str | None = "1",
) -> dict:
    return {"nom": nom, "id": id, "maj": maj, "valeur": valeur}


def record(
    pdv_id: str | None, received: str | datetime, entries: list | None, **fields
) -> dict:
    timestamp = at(received)
    metadata = {
        "record_id": next(_ids),
        "feed_date": timestamp.date(),
        "received_at": timestamp,
    }
    return metadata | {"pdv_id": pdv_id, "prix": entries} | fields


def _attributes(values: dict) -> str:
    return "".join(
        f" {name}={quoteattr(value)}"
        for name, value in values.items()
        if value is not None
    )


def pdv(id: str | None, *children: str | dict, **attributes: str) -> str:
    """Build a station XML element. Each child is either an XML string or an `entry` dict."""
    inner_xml = "".join(
        child if isinstance(child, str) else f"<prix{_attributes(child)}/>"
        for child in children
    )
    return f"<pdv{_attributes({'id': id, **attributes})}>{inner_xml}</pdv>"


def stock_out(
    debut: str | None, fin: str | None = None, nom: str | None = "Gazole"
) -> str:
    return f"<rupture{_attributes({'nom': nom, 'debut': debut, 'fin': fin})}/>"


def feed(*stations: str, encoding: str = "ISO-8859-1") -> bytes:
    text = (
        f'<?xml version="1.0" encoding="{encoding}"?><feed>{"".join(stations)}</feed>'
    )
    return text.encode(encoding, "xmlcharrefreplace")


def make_zip(*members: bytes, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive, naming the members so that the first one sorts last by name."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for index, content in enumerate(members):
            zip_file.writestr(f"member_{9 - index}.xml", content)
    return buffer.getvalue()


def archive(
    kind: str, day: str, payload: bytes | None, status: int | None = 200
) -> dict:
    return {
        "archive_id": next(_ids),
        "url": f"https://feeds.fuel.example/{kind}/{day}",
        "feed_kind": kind,
        "feed_date": date.fromisoformat(day),
        "fetched_at": at("2024-03-03 05:00"),
        "http_status": status,
        "payload": payload,
    }


def feed_archive(kind: str, day: str, *stations: str) -> dict:
    return archive(kind, day, make_zip(feed(*stations)))


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
