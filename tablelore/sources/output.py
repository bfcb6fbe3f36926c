"""Fault-tolerant job output with atomic commits.

Spark writes each table change to a new folder ``<root>/<table>/batch=<name>``. A small manifest,
written last, lists the committed batches. Commits are therefore atomic across tables, and files
are never overwritten or deleted. An output folder supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelore.cluster import (
    checkpoint_to_shared_dir,
    with_small_arrow_batches,
    get_checkpoint_dir,
)
from tablelore.errors import NotFound
from tablelore.sources import folders

# A keyed table is compacted into a single batch once it reaches this many batches.
COMPACT_AT = 16

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class TableChange:
    """Rows to write to a table.

    Rows are upserted on ``keys``, or appended if there are none. ``replaces_all`` replaces all
    existing rows instead.
    """

    rows: DataFrame
    keys: Sequence[str] = ()
    replaces_all: bool = False
    file_format: str = "parquet"
    compression: str | None = None


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(null_columns).limit(0)


@dataclass(frozen=True)
class OutputFolder:
    """Reader and writer for the job output tables under one root path."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None = None) -> "OutputFolder":
        """Open ``out_dir``, which need not exist, or a new folder in the checkpoint directory."""
        return cls(
            spark, out_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest()["tables"]

    def read(
        self, table: str, schema_if_absent: StructType | str | None = None
    ) -> DataFrame:
        """Read the latest committed snapshot of the table."""
        entry = self._manifest()["tables"].get(table)
        if entry is not None:
            return self._load(table, entry)
        if schema_if_absent is None:
            raise NotFound(f"No table '{table}' has been written to {self.root}")
        return no_rows(self.spark, schema_if_absent)

    def unwritten(self, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose keys are not yet in the table."""
        return (
            rows.join(self.read(table), list(keys), "left_anti")
            if table in self
            else rows
        )

    def needs_compaction(self, table: str) -> bool:
        """Return whether the table has too many batches to merge efficiently on read."""
        return (
            len(self._manifest()["tables"].get(table, {}).get("batches", []))
            >= COMPACT_AT
        )

    def keys(self, table: str) -> list[str]:
        """Return the table's upsert key columns."""
        return self._manifest()["tables"].get(table, {}).get("keys", [])

    def position(self, stream_name: str) -> int:
        """Return the stream's last committed micro-batch ID, or -1 if there is none."""
        return self._manifest()["positions"].get(stream_name, -1)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        """Commit ``rows``, replacing existing rows with the same ``keys``."""
        self.commit({table: TableChange(rows, keys, file_format=file_format)})

    def commit(
        self,
        changes: Mapping[str, TableChange],
        positions: Mapping[str, int] | None = None,
        check: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> None:
        """Write the changes in parallel and commit them atomically with any stream ``positions``.

        ``check`` receives the staged rows and may raise to abort the commit.
        """
        manifest = self._manifest()
        version = manifest["version"] + 1
        batch = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        changes = {
            table: self._compacted(table, change) for table, change in changes.items()
        }
        with with_small_arrow_batches(self.spark), ThreadPoolExecutor(
            len(changes)
        ) as pool:
            futures = {}
            for table, change in changes.items():
                write_batch = inheritable_thread_target(self.spark)(self._write)
                futures[table] = pool.submit(write_batch, table, change, batch)
        entries = {table: future.result() for table, future in futures.items()}
        if check is not None:
            check({table: self._load(table, entry) for table, entry in entries.items()})
        for table in entries.keys() & manifest["tables"].keys():
            if not changes[table].replaces_all:
                entries[table]["batches"] += manifest["tables"][table]["batches"]
        manifest = {
            "version": version,
            "tables": manifest["tables"] | entries,
            "positions": manifest["positions"] | dict(positions or {}),
        }
        folders.create_text(
            self.spark, self._manifest_path(version), json.dumps(manifest)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _manifest(self) -> dict:
        """Read the latest manifest.

        Versions are contiguous, so an exponential search finds it without listing the folder.
        """

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._manifest_path(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest_version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if latest_version == 0:
            return {"version": 0, "tables": {}, "positions": {}}
        return json.loads(
            folders.read_text(self.spark, self._manifest_path(latest_version))
        )

    def _compacted(self, table: str, change: TableChange) -> TableChange:
        if not change.keys or change.replaces_all or not self.needs_compaction(table):
            return change
        rows = checkpoint_to_shared_dir(change.rows)
        unchanged_rows = self.read(table).join(rows, list(change.keys), "left_anti")
        return replace(change, rows=rows.unionByName(unchanged_rows), replaces_all=True)

    def _write(self, table: str, change: TableChange, batch: str) -> dict:
        path = f"{self.root}/{table}/batch={batch}"
        compression_options = (
            {"compression": change.compression} if change.compression else {}
        )
        change.rows.write.save(
            path, change.file_format, **_JSON_OPTIONS, **compression_options
        )
        return {
            "batches": [batch],
            "keys": list(change.keys),
            "format": change.file_format,
            "schema": change.rows.schema.jsonValue(),
        }

    def _load(self, table: str, entry: dict) -> DataFrame:
        base_path = f"{self.root}/{table}"
        paths = [f"{base_path}/batch={batch}" for batch in entry["batches"]]
        schema = StructType.fromJson(entry["schema"]).add("batch", "string")
        rows = self.spark.read.load(
            paths, entry["format"], schema, basePath=base_path, **_JSON_OPTIONS
        )
        if entry["keys"] and len(paths) > 1:
            batch_rank = F.rank().over(
                Window.partitionBy(*entry["keys"]).orderBy(F.desc("batch"))
            )
            rows = rows.withColumn("batch", batch_rank).filter("batch = 1")
        return rows.drop("batch")
