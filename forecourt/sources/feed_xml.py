"""Parse feed XML into station records with a fixed, all-string schema.

`scan_xml_files` reads extracted files with Spark's XML source. The load jobs use `scan_archives`, which parses while
decompressing. As a result, the XML (ten times the size of its archive) is never written to storage; a large document
is split across tasks; a station with millions of price entries need not fit in one row; and a document truncated
between two stations fails the job, whereas Spark's reader would accept it.
"""

import re
from collections.abc import Callable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.functions.parsing import first_child_text
from forecourt.schemas import BOOLEAN, DATE, LONG, STATION_RECORD, STRING, struct_of
from forecourt.session import estimate_task_count
from forecourt.sources.archives import (
    OK,
    FirstMemberReader,
    naming_archive,
    was_downloaded,
)

ENTRIES_PER_ROW = 2_000
ENTRIES_PER_BATCH = 20_000

# An archive's compressed size determines its number of splits (shares). Each split must decompress the whole archive,
# so very small or very many splits are not worth the overhead.
MIN_SHARE_BYTES = 256 * 1024
MAX_SHARES = 16

ARCHIVE_RECORDS_SCHEMA = StructType(
    [
        *struct_of(archive_id=LONG, feed_kind=STRING, feed_date=DATE, station_no=LONG),
        *struct_of(marks_archive=BOOLEAN, marks_station=BOOLEAN),
        *STATION_RECORD,
    ]
)

_ATTRIBUTES = ("latitude", "longitude", "cp", "pop")
_TEXT_CHILDREN = ("adresse", "ville")

# Matches consecutive self-closing price entries. A match cannot open or close another element, a comment or a CDATA
# section.
_PLAIN_ENTRIES = re.compile(rb'(?:<prix(?: \w++="[^"<>]*+")*+ ?/>\s*+)++')

# Spark's XML source prefixes attribute names with an underscore.
_XML_SCHEMA = """
    _id string, _latitude string, _longitude string, _cp string, _pop string,
    adresse array<string>, ville array<string>,
    prix array<struct<_nom: string, _id: string, _maj: string, _valeur: string>>
"""


def scan_xml_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the XML files at `path` into one record per station, including the source file_name.

    Spark's reader accepts a file truncated between two stations, so extract the files with `require_xml`.
    """
    reader = spark.read.schema(_XML_SCHEMA).options(
        rowTag="pdv", ignoreSurroundingSpaces=False, mode="FAILFAST"
    )
    attributes = (col(f"_{name}").alias(name) for name in _ATTRIBUTES)
    children = (
        coalesce(col(name).cast(STATION_RECORD[name].dataType), array()).alias(name)
        for name in (*_TEXT_CHILDREN, "prix")
    )
    return reader.xml(path).select(
        "_metadata.file_name", col("_id").alias("pdv_id"), *attributes, *children
    )


def scan_archives(archives: DataFrame) -> DataFrame:
    """The station records of the usable archives, in a batch or a stream. Malformed XML fails the job.

    A station's entries may be spread over several rows, which share its archive_id and station_no. Exactly one row of
    each station has marks_station set, and exactly one of each archive marks_archive; that one holds no station.

    Payloads are scanned once and dealt out while still compressed, which costs little beside parsing them.
    """
    payload_size = octet_length("payload")
    downloads = archives.where(was_downloaded() & (payload_size > 0))
    n_tasks = estimate_task_count(archives)
    n_splits = least(ceil(payload_size / MIN_SHARE_BYTES), lit(MAX_SHARES))
    return (
        downloads.select(
            "archive_id",
            "feed_kind",
            "feed_date",
            "payload",
            n_splits.cast("int").alias("n_shares"),
        )
        .withColumn("share", explode(sequence(lit(0), col("n_shares") - 1)))
        .repartitionById(
            n_tasks, pmod(F.hash("archive_id"), lit(n_tasks)) + col("share")
        )
        .mapInArrow(_read_splits, ARCHIVE_RECORDS_SCHEMA)
    )


def summarize_stations(records: DataFrame) -> DataFrame:
    """Aggregate `scan_archives` output to one row per station: attributes, first address and town, and n_entries."""
    text_columns = (
        first_child_text(col(child)).alias(child) for child in _TEXT_CHILDREN
    )
    return (
        records.where(col("station_no").isNotNull())
        .groupBy("archive_id", "station_no", "pdv_id", *_ATTRIBUTES, *text_columns)
        .agg(F.sum(size("prix")).alias("n_entries"))
        .drop("station_no")
    )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(ARCHIVE_RECORDS_SCHEMA)
    rows, n_entries = [], 0
    for archive in (archive for batch in batches for archive in batch.to_pylist()):
        member = FirstMemberReader(archive.pop("payload"))
        if member.outcome != OK:
            continue
        if archive["share"] == 0:
            rows.append(archive | {"marks_archive": True})
        with naming_archive(archive["archive_id"]):
            for record in _SplitParser(archive["share"], archive["n_shares"]).records(
                member.blocks
            ):
                rows.append(archive | record)
                n_entries += 1 + len(record["prix"])
                if n_entries >= ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_entries = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


class _StationParser:
    """Streaming parser for a document's `pdv` elements and their direct children. It does not build a tree."""

    def __init__(self):
        self._parser = expat.ParserCreate()
        self._parser.StartElementHandler, self._parser.EndElementHandler = (
            self._start,
            self._end,
        )
        if hasattr(self._parser, "SetReparseDeferralEnabled"):
            # An entry must be reported with the block that completes it, or two splits could disagree on which owns it.
            self._parser.SetReparseDeferralEnabled(False)
        self._keeps_entries = False
        self._ready: list[dict] = []
        self._station: dict | None = None
        self._entries: list[dict] = []
        self._text: list[str] = []
        self._depth = self._n_stations = 0

    def stations(self, blocks: Iterator[bytes]) -> Iterator[dict]:
        """Yield each station with all its addresses and towns, but without its price entries."""
        for block in blocks:
            self._skim(block)
            yield from self._take_ready()

    def _skim(self, block: bytes) -> None:
        """Parse a block, skipping price entries directly under a station. This is much faster than a full parse."""
        offset = 0
        # Null bytes indicate UTF-16, where any regex match would be a false positive.
        for match in () if b"\0" in block else _PLAIN_ENTRIES.finditer(block):
            self._parser.Parse(block[offset : match.start()], False)
            self._parser.Parse(
                b" " if self._station and not self._depth else match[0], False
            )
            offset = match.end()
        self._parser.Parse(block[offset:], False)

    def _take_ready(self) -> list[dict]:
        ready, self._ready = self._ready, []
        return ready

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if self._station is None:
            if tag == "pdv":
                self._n_stations += 1
                self._station = {name: attributes.get(name) for name in _ATTRIBUTES}
                self._station.update(
                    station_no=self._n_stations,
                    pdv_id=attributes.get("id"),
                    adresse=(),
                    ville=(),
                )
            return
        self._depth += 1
        if self._depth > 1:
            self._parser.CharacterDataHandler = None
        elif tag == "prix" and self._keeps_entries:
            self._entries.append(attributes)
        elif tag in _TEXT_CHILDREN:
            self._text = []
            self._parser.CharacterDataHandler = self._text.append

    def _end(self, tag: str) -> None:
        if self._depth:
            self._depth -= 1
            if tag in _TEXT_CHILDREN and not self._depth:
                self._parser.CharacterDataHandler = None
                self._station[tag] += ("".join(self._text),)
        elif self._station:
            self._finish_station()
            self._station, self._entries = None, []

    def _finish_station(self) -> None:
        self._ready.append(self._station)


class _SplitParser(_StationParser):
    """Parser for one split of a document. Blocks are assigned to splits round-robin.

    Every split tracks all stations, but collects only the price entries in its own blocks.
    """

    def __init__(self, split_index: int, n_splits: int):
        super().__init__()
        self._share = split_index
        self._n_shares = n_splits

    def records(self, read_blocks: Callable[[], Iterator[bytes]]) -> Iterator[dict]:
        # Entries are emitted with their address and town. If those are not parsed yet, a second parser looks ahead.
        lookahead = _StationParser().stations(read_blocks())
        lookahead_station = {"station_no": 0}
        for block_index, block in enumerate(read_blocks()):
            self._keeps_entries = block_index % self._n_shares == self._share
            if self._keeps_entries:
                self._parser.Parse(block, False)
            else:
                self._skim(block)
            if len(self._entries) >= ENTRIES_PER_ROW:
                has_text_fields = all(self._station[child] for child in _TEXT_CHILDREN)
                while (
                    not has_text_fields
                    and lookahead_station["station_no"] < self._n_stations
                ):
                    lookahead_station = next(lookahead, self._station)
                self._release_full_rows(
                    self._station if has_text_fields else lookahead_station
                )
            yield from self._take_ready()
        self._parser.Parse(b"", True)
        yield from self._ready

    def _finish_station(self) -> None:
        self._release_full_rows(self._station)
        if self._entries or self._keeps_entries:
            self._ready.append(
                self._station
                | {"prix": self._entries, "marks_station": self._keeps_entries}
            )

    def _release_full_rows(self, station: dict) -> None:
        chunk_size = ENTRIES_PER_ROW
        n_to_flush = len(self._entries) // chunk_size * chunk_size
        self._ready += [
            station | {"prix": self._entries[i : i + chunk_size]}
            for i in range(0, n_to_flush, chunk_size)
        ]
        self._entries = self._entries[n_to_flush:]
