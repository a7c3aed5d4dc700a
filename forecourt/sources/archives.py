"""Read downloaded ZIP archives, which Spark does not support natively. Only the first member of each is read."""

import hashlib
import io
import lzma
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from xml.parsers import expat

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.schemas import LONG, STRING, struct_of
from forecourt.session import materialize, spread
from forecourt.storage.files import Folder

OK = "ok"
FAILED = "failed"
CORRUPT = "corrupt"
EMPTY = "empty"

MANIFEST_SCHEMA = struct_of(
    archive_id=LONG,
    outcome=STRING,
    member_name=STRING,
    member_bytes=LONG,
    member_sha256=STRING,
)

BLOCK_BYTES = 256 * 1024

# Raised by the standard library for corrupt, truncated or encrypted archives and unsupported compression methods.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class FirstMemberReader:
    """Streams the first member of an archive in blocks to keep memory use bounded.

    The member is read in full once on construction, because corruption may only show up in the final checksum check,
    and a corrupt archive must not produce partial output.
    """

    def __init__(self, payload: bytes | None):
        self.outcome = EMPTY
        self.name = None
        self.size = None
        try:
            self._archive = zipfile.ZipFile(io.BytesIO(payload))
            if self._archive.infolist():
                self.size = sum(map(len, self.blocks()))
                self.outcome, self.name = OK, self._archive.infolist()[0].filename
        except _ZIP_ERRORS:
            self.outcome = CORRUPT

    def blocks(self) -> Iterator[bytes]:
        with self._archive.open(self._archive.infolist()[0]) as member:
            yield from iter(partial(member.read, BLOCK_BYTES), b"")


@contextmanager
def naming_archive(archive_id: int) -> Iterator[None]:
    """Re-raise XML parse errors as a ValueError that includes the archive ID."""
    try:
        yield
    except expat.ExpatError as error:
        raise ValueError(f"Malformed XML in archive {archive_id}: {error}") from error


def was_downloaded() -> Column:
    """Check for a non-error HTTP status. Checking for a body is not enough, since error responses can have one."""
    return col("http_status").isNotNull() & (col("http_status") < 400)


def classify_archives(archives: DataFrame) -> DataFrame:
    """Add an outcome column (`ok`, `failed`, `corrupt` or `empty`) and drop the payload."""
    outcome = when(
        was_downloaded(), arrow_udf(_classify_payloads, STRING)("payload")
    ).otherwise(FAILED)
    return spread(archives, "archive_id").withColumn("outcome", outcome).drop("payload")


def _classify_payloads(payloads: pa.Array) -> pa.Array:
    return pa.array(
        [FirstMemberReader(payload.as_py()).outcome for payload in payloads],
        pa.string(),
    )


def unzip_feeds(
    archives: DataFrame,
    out_dir: str,
    require_xml: bool = False,
    file_system: Callable[[str], tuple[fs.FileSystem, str]] = fs.FileSystem.from_uri,
) -> DataFrame:
    """Extract each archive's first member to `out_dir/<archive_id>.xml` and return one manifest row per archive.

    With `require_xml`, a member that is not a single well-formed document fails the job. Executors write through
    Arrow, which ignores the session's Hadoop configuration. If the store needs an endpoint or credentials, pass a
    `file_system` that resolves the directory URI to a file system and a path.
    """
    folder = Folder(archives.sparkSession, out_dir)
    folder.make()
    # Arrow uses the `s3` URI scheme where Hadoop uses `s3a`.
    open_target = partial(file_system, re.sub("^s3a:", "s3:", folder.uri()))
    is_downloaded = was_downloaded()
    payloads = archives.select(
        "archive_id", is_downloaded, when(is_downloaded, col("payload"))
    )
    payloads = spread(
        payloads.toDF("archive_id", "downloaded", "payload"), "archive_id"
    )
    return materialize(
        payloads.mapInArrow(
            partial(_extract_members, open_target, require_xml), MANIFEST_SCHEMA
        )
    )


def _extract_members(
    open_target: Callable[[], tuple[fs.FileSystem, str]],
    require_xml: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    target_fs, out_dir = open_target()
    for batch in batches:
        manifest = []
        for archive in batch.to_pylist():
            member = FirstMemberReader(archive["payload"])
            row = {
                "archive_id": archive["archive_id"],
                "outcome": member.outcome if archive["downloaded"] else FAILED,
            }
            if member.outcome == OK:
                blocks = (
                    _validate_xml_blocks(member.blocks())
                    if require_xml
                    else member.blocks()
                )
                with naming_archive(archive["archive_id"]):
                    digest = _write_atomically(
                        blocks, target_fs, out_dir, f"{archive['archive_id']}.xml"
                    )
                row.update(
                    member_name=member.name,
                    member_bytes=member.size,
                    member_sha256=digest,
                )
            manifest.append(row)
        yield pa.RecordBatch.from_pylist(manifest, to_arrow_schema(MANIFEST_SCHEMA))


def _validate_xml_blocks(blocks: Iterator[bytes]) -> Iterator[bytes]:
    parser = expat.ParserCreate()
    for block in blocks:
        parser.Parse(block, False)
        yield block
    parser.Parse(b"", True)


def _write_atomically(
    blocks: Iterator[bytes], target_fs: fs.FileSystem, out_dir: str, name: str
) -> str:
    """Write to a hidden temporary file, move it into place and return its SHA-256 digest.

    This prevents a failed or duplicate task attempt from leaving a partial file at the final path.
    """
    digest = hashlib.sha256()
    temp_path = f"{out_dir}/.draft-{uuid.uuid4().hex}"
    with target_fs.open_output_stream(temp_path) as stream:
        for block in blocks:
            digest.update(block)
            stream.write(block)
    target_fs.move(temp_path, f"{out_dir}/{name}")
    return digest.hexdigest()
