"""Versioned storage for named outputs: tables, CSV exports, JSON documents and models."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.runtime import new_scratch_path
from cohortlens.sources import csv_files
from cohortlens.sources.filesystem import FileSystem

_VERSION_PATTERN = re.compile(r"v\d{8}")

# Written last, after the data and any markers. Spark's own _SUCCESS file is written earlier and can be disabled.
_COMPLETE = "_COMPLETE"

# A version written in a transaction stores its id in _AWAITS and is visible once _releases has a file with that name.
_AWAITS, _RELEASES = "_AWAITS", "_releases"


class MissingOutputError(FileNotFoundError):
    """Raised when the requested output has no complete version."""


class OutputMismatchError(MissingOutputError):
    """Raised when an output exists but was built for a different model or table."""


class Store:
    """Store versioned outputs as ``<root>/<name>/v00000001``, ``v00000002`` and so on.

    Readers see the latest complete version, so a rerun replaces an output
    atomically, a failed run leaves the previous version readable, and nothing has
    to be deleted. Each output supports only one writer at a time.

    A version can be tagged with markers: empty files that identify its type or what it belongs to.

    To keep outputs consistent, write them in one transaction (:meth:`draft`), which a single new file commits atomically.

    If ``root`` is omitted, the store uses a new directory under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self.files = FileSystem(spark, self.root)
        self._numbers: dict[str, range] = {}
        self._draft_id: str | None = None
        self._known_releases: frozenset[str] | None = None

    def draft(self) -> Self:
        """Begin a transaction: return a view whose writes are hidden from other readers until :meth:`release`."""
        view = copy(self)
        view._draft_id = uuid.uuid4().hex
        return view

    def release(self) -> None:
        """Atomically commit all versions written in this transaction."""
        self.files.touch(f"{self.root}/{_RELEASES}/{self._draft_id}")

    @contextmanager
    def together(self) -> Iterator[Self]:
        """Yield a transaction that commits if the block succeeds. Nested calls join the outer transaction."""
        txn = self if self._draft_id else self.draft()
        yield txn
        if txn is not self:
            txn.release()

    def snapshot(self) -> Self:
        """Return a view that ignores transactions committed later, for consistent reads across outputs."""
        view = copy(self)
        view._known_releases = frozenset(
            self.files.names_in(f"{self.root}/{_RELEASES}")
        )
        return view

    def _is_released(self, path: str) -> bool:
        if not self.is_marked(path, _AWAITS):
            return True
        txn_id = self.files.read_text(f"{path}/{_AWAITS}")
        if self._known_releases is not None:
            return txn_id in self._known_releases
        return txn_id == self._draft_id or self.files.exists(
            f"{self.root}/{_RELEASES}/{txn_id}"
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:08d}"

    def _started_numbers(self, name: str) -> range:
        """Return all started version numbers. List once, then probe for newer ones to avoid a listing per micro-batch."""
        version_range = self._numbers.get(name)
        if not version_range:
            entries = self.files.names_in(f"{self.root}/{name}")
            listed_versions = [
                int(entry[1:]) for entry in entries if _VERSION_PATTERN.fullmatch(entry)
            ]
            version_range = range(
                min(listed_versions, default=1), max(listed_versions, default=0) + 1
            )
        while self.files.exists(self._folder(name, version_range.stop)):
            version_range = range(version_range.start, version_range.stop + 1)
        self._numbers[name] = version_range
        return version_range

    def versions(self, name: str, marker: str | None = None) -> Iterator[str]:
        """Iterate over the paths of an output's complete versions, newest first, optionally filtered by ``marker``."""
        required_markers = [marker, _COMPLETE] if marker else [_COMPLETE]
        paths = (
            self._folder(name, version)
            for version in reversed(self._started_numbers(name))
        )
        complete_paths = (
            path
            for path in paths
            if all(self.is_marked(path, required) for required in required_markers)
        )
        return filter(self._is_released, complete_paths)

    def is_marked(self, path: str, marker: str) -> bool:
        return self.files.exists(f"{path}/{marker}")

    def has(self, name: str, marker: str | None = None) -> bool:
        return any(self.versions(name, marker))

    def path(self, name: str, marker: str | None = None) -> str:
        """Return the path of an output's current version, or of the latest version with ``marker``."""
        current_path = next(self.versions(name, marker), None)
        if current_path is None and marker and self.has(name):
            raise OutputMismatchError(
                f"The '{name}' in {self.root} belongs to another training run; build it again."
            )
        if current_path is None:
            raise MissingOutputError(
                f"{self.root} holds no complete '{name}'; run the job that builds it first."
            )
        return current_path

    def relative(self, path: str) -> str:
        """Return a version's path relative to the root, so that it stays valid if the store is moved."""
        return path.removeprefix(f"{self.root}/")

    @contextmanager
    def new_version(self, name: str, *markers: str | None) -> Iterator[str]:
        """Yield the path for a new version. If the block succeeds, write the ``markers`` and mark it complete."""
        path = self._folder(name, self._started_numbers(name).stop)
        yield path
        if self._draft_id:
            self.files.write_text(f"{path}/{_AWAITS}", self._draft_id)
        for marker in filter(None, [*markers, _COMPLETE]):
            self.files.touch(f"{path}/{marker}")

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        marker: str | None = None,
    ) -> DataFrame:
        """Write Parquet partitioned by the ``partition_by`` columns and return the written rows."""
        with self.new_version(name, marker) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        return self.read_table(name, df.schema)

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else df.select(*schema.names)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV with a header and return the written rows."""
        with self.new_version(name) as path:
            csv_files.write_csv(df, path)
        return self.read_csv(name, df.schema)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        return csv_files.read_csv(self.spark, self.path(name), schema)

    def write_json(self, name: str, df: DataFrame, *markers: str | None) -> DataFrame:
        """Write JSON Lines with explicit nulls and return the written rows."""
        with self.new_version(name, *markers) as path:
            df.write.json(path, ignoreNullFields=False)
        return self.read_json(name, df.schema)

    def read_json(
        self, name: str, schema: StructType, marker: str | None = None
    ) -> DataFrame:
        return self.spark.read.json(
            self.path(name, marker), schema=schema, mode="FAILFAST"
        )

    def write_document(
        self, name: str, document: dict[str, Any], marker: str | None = None
    ) -> None:
        """Write a small JSON document, such as model parameters, without starting a Spark job."""
        with self.new_version(name, marker) as path:
            self.files.write_text(
                f"{path}/document.json", json.dumps(document, allow_nan=False) + "\n"
            )

    def read_document(self, name: str, marker: str | None = None) -> dict[str, Any]:
        return self._document_in(self.path(name, marker))

    def read_documents(self, name: str) -> list[dict[str, Any]]:
        """Read all complete versions of a document, newest first. Raise ``MissingOutputError`` if there are none."""
        return [
            self._document_in(path)
            for path in list(self.versions(name)) or [self.path(name)]
        ]

    def _document_in(self, path: str) -> dict[str, Any]:
        return json.loads(self.files.read_text(f"{path}/document.json"))
