"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, so the table is lost if the job fails or reads from its own output
path. Instead, each write goes to a new directory and is committed by a numbered manifest listing the table's data
directories. Until that manifest exists, readers and restarted jobs see the previous version.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.session import cached
from forecourt.storage.files import Folder
from forecourt.storage.parquet import empty_table, partitioned_writing

_DEFAULT_PARTITION = "all"
_DATA_FOLDER = re.compile("v([0-9]+)-[0-9a-f]{32}")

# A version stays readable until this many newer versions have been committed.
KEPT_VERSIONS = 10


class VersionedTable:
    """A versioned table that supports one writer at a time.

    If the column expression `part` is given, the table is partitioned by it and partitions are replaced independently.
    Each partition is named by its value cast to a string, which must be a valid directory name (e.g. a date or number).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        part: Column | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema = schema
        self._part = None if part is None else part.cast("string")
        self._versions = Folder(spark, self.folder / "_versions")
        self._number = 0
        self._version = {"parts": {}, "schema": None, "batch_id": -1}
        # Maps each directory written by this instance to the last version that references it.
        self._own_folders: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current()["schema"] is not None

    def parts(self) -> list[str]:
        return sorted(self._current()["parts"])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when it is replayed after a restart."""
        return batch_id <= self._current()["batch_id"]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally only the given partitions. An unwritten table reads as empty."""
        manifest = self._current()
        schema = (
            StructType.fromJson(manifest["schema"])
            if manifest["schema"]
            else self.schema
        )
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}.")
        paths = [
            self.folder / path
            for part, path in manifest["parts"].items()
            if parts is None or part in parts
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def replace(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the table with `df`. If `parts` is given, overwrite only those partitions and any in `df`."""
        existing = self._current()["parts"]
        retained_parts = {
            part: path
            for part, path in existing.items()
            if parts is not None and part not in parts
        }
        self._commit(df, retained_parts, batch_id)

    def append(self, df: DataFrame) -> None:
        """Atomically append `df` to an unpartitioned table without rewriting existing files."""
        self._commit(
            df, {path: path for path in self._current()["parts"].values()}, None
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        return {part for (part,) in df.select(self._part).distinct().collect()}

    def unused_folders(self) -> list[str]:
        """Return data directories unreferenced by the last `KEPT_VERSIONS` versions, excluding in-progress writes."""
        self._current()
        versions = range(max(self._number - KEPT_VERSIONS, 0) + 1, self._number + 1)
        manifests = (
            json.loads(self._versions.read_text(str(number))) for number in versions
        )
        in_use = {
            path.partition("/")[0]
            for manifest in manifests
            for path in manifest["parts"].values()
        }
        matches = (
            match for match in map(_DATA_FOLDER.fullmatch, self.folder.names()) if match
        )
        return [
            self.folder / match[0]
            for match in matches
            if int(match[1]) <= self._number and match[0] not in in_use
        ]

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` with `merge_fn(existing, df)`. Other partitions are not read."""
        with cached(df):
            # Include the default partition so that the first merge partitions a previously unpartitioned table.
            affected_parts = (
                None if self._part is None else {_DEFAULT_PARTITION, *self.parts_of(df)}
            )
            self.replace(
                merge_fn(self.read(affected_parts), df), affected_parts, batch_id
            )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert `df`, replacing existing rows with the same non-null key. Idempotent for non-null keys."""
        self.merge(
            df,
            lambda existing, incoming: existing.join(
                incoming, list(key), "left_anti"
            ).unionByName(incoming),
        )

    def _commit(
        self, df: DataFrame, retained_parts: dict[str, str], batch_id: int | None
    ) -> None:
        previous_manifest = self._version
        number = self._number + 1
        df = df if self.schema is None else df.select(*self.schema.names)
        name = f"v{number}-{uuid.uuid4().hex}"
        manifest = {
            "parts": retained_parts | self._write(df, name),
            "schema": df.schema.jsonValue(),
            "batch_id": previous_manifest["batch_id"] if batch_id is None else batch_id,
        }
        self._versions.create(str(number), json.dumps(manifest))
        self._own_folders[name] = number
        self._tidy_up(
            number,
            in_use={path.partition("/")[0] for path in manifest["parts"].values()},
        )

    def _write(self, df: DataFrame, name: str) -> dict[str, str]:
        if self._part is None:
            df.write.parquet(self.folder / name)
            return {_DEFAULT_PARTITION: name}
        with partitioned_writing(df.sparkSession):
            output_df = df.withColumn("part", self._part).hint("rebalance", "part")
            output_df.write.partitionBy("part").parquet(self.folder / name)
        partition_dirs = (
            subdir for subdir in self.folder.names(name) if subdir.startswith("part=")
        )
        return {
            subdir.removeprefix("part="): f"{name}/{subdir}"
            for subdir in partition_dirs
        }

    def _tidy_up(self, number: int, in_use: Collection[str]) -> None:
        """Delete this instance's expired data directories to limit storage growth in long-running streams.

        Directories from earlier runs are never removed.
        """
        for name, last_used in list(self._own_folders.items()):
            if name in in_use:
                self._own_folders[name] = number
            elif number - last_used >= KEPT_VERSIONS:
                self.folder.remove(name)
                del self._own_folders[name]

    def _current(self) -> dict:
        number = self._number or max(
            (int(name) for name in self._versions.names() if name.isdigit()), default=0
        )
        while self._versions.has(str(number + 1)):
            number += 1
        if number != self._number:
            self._number, self._version = number, json.loads(
                self._versions.read_text(str(number))
            )
        return self._version
