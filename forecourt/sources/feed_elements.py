"""Read non-price feed elements, such as services and stock-out notices."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.functions.parsing import parse_integer
from forecourt.schemas import DATE, STRING, struct_of
from forecourt.session import spread
from forecourt.sources.archives import (
    OK,
    FirstMemberReader,
    naming_archive,
    was_downloaded,
)

ROWS_PER_BATCH = 20_000


def scan_station_elements(
    archives: DataFrame, path: Sequence[str], attributes: Sequence[str] = ()
) -> DataFrame:
    """Read s_id, feed_date, `text` and `attributes` for each element at `path` under a station in the valid archives.

    Each station also produces one row with only s_id and feed_date set. Stations with a non-numeric ID are dropped,
    and malformed XML fails the job.
    """
    schema = struct_of(
        feed_date=DATE, pdv_id=STRING, text=STRING, **dict.fromkeys(attributes, STRING)
    )
    downloads = spread(
        archives.where(was_downloaded()).select("archive_id", "feed_date", "payload"),
        "archive_id",
    )
    elements = downloads.mapInArrow(
        partial(_read_archives, list(path), to_arrow_schema(schema)), schema
    )
    return (
        elements.withColumn("s_id", parse_integer(col("pdv_id")))
        .dropna(subset="s_id")
        .drop("pdv_id")
    )


def _read_archives(
    path: list[str], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            member = FirstMemberReader(archive["payload"])
            if member.outcome == OK:
                with naming_archive(archive["archive_id"]):
                    yield from _ElementParser(
                        path, {"feed_date": archive["feed_date"]}
                    ).rows(member.blocks())

    rows = iter_rows()
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


class _ElementParser:
    """Streaming parser that emits each matching element when it closes, so a station can contain any number of them.

    Only the text before an element's first child is captured.
    """

    def __init__(self, path: list[str], source_metadata: dict):
        self._parser = expat.ParserCreate()
        self._parser.StartElementHandler, self._parser.EndElementHandler = (
            self._start,
            self._end,
        )
        self._wanted = ["pdv", *path]
        self._source = source_metadata
        self._open: list[str] = []
        self._ready: list[dict] = []
        self._attributes: dict[str, str] = {}
        self._text: list[str] = []

    def rows(self, blocks: Iterator[bytes]) -> Iterator[dict]:
        for block in blocks:
            self._parser.Parse(block, False)
            yield from self._ready
            self._ready = []
        self._parser.Parse(b"", True)
        yield from self._ready

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if self._open:
            self._open.append(tag)
            self._parser.CharacterDataHandler = None
            if self._open == self._wanted:
                self._attributes, self._text = attributes, []
                self._parser.CharacterDataHandler = self._text.append
        elif tag == "pdv":
            self._open.append(tag)
            self._source = self._source | {"pdv_id": attributes.get("id")}
            self._ready.append(self._source)

    def _end(self, tag: str) -> None:
        if self._open == self._wanted:
            self._parser.CharacterDataHandler = None
            self._ready.append(
                self._attributes | self._source | {"text": "".join(self._text)}
            )
        del self._open[-1:]
