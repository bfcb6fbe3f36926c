"""The description store: dataset and column collections, plus an audit trail of loads."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.description_format import COLLECTIONS, Collection
from tablelore.errors import LoadMismatchError
from tablelore.operators import descriptions, store_objects
from tablelore.operators.joins import broadcast_or_salted_join, union_all
from tablelore.sources.output import TableChange, OutputFolder, no_rows
from tablelore.sources.tables import SCHEMAS, Tables
from tablelore.text_index import TextIndex

FILE_KEY = ["file_id", "file_path"]

# Takes a collection and its objects, and returns the objects to retain.
RetentionPolicy = Callable[[Collection, DataFrame], DataFrame]


def _verify_counts(written: Mapping[str, DataFrame], loads: DataFrame) -> None:
    expected = loads.selectExpr(*FILE_KEY, "-total_objects_created AS surplus")
    objects = union_all(
        written[c.table].select(store_objects.LINEAGE_COLUMNS) for c in COLLECTIONS
    )
    actual = store_objects.join_source_files(objects, loads, "inner").selectExpr(
        *FILE_KEY, "1 AS surplus"
    )
    by_file = expected.union(actual).groupBy(*FILE_KEY)
    mismatch = (
        by_file.agg(F.sum("surplus").alias("surplus")).filter("surplus != 0").first()
    )
    if mismatch is not None:
        raise LoadMismatchError(
            f"File {mismatch.file_id} is off by {mismatch.surplus} objects"
        )


def _build_audit_changes(parsed: DataFrame) -> dict[str, TableChange]:
    return {
        "loads": TableChange(descriptions.build_load_report(parsed)),
        "refusals": TableChange(descriptions.refusals(parsed)),
    }


@dataclass(frozen=True)
class DescriptionStore:
    """A description store backed by an output folder, with atomic commits.

    Besides the two collections, it maintains ``loads`` (each file's outcome), ``refusals`` (rejected
    input, with reasons) and ``unnamed`` (objects with an incomplete key). Reads fall back to the
    collections in ``origin`` until the first commit copies them into the store.
    """

    folder: OutputFolder
    origin: Tables

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        out_dir: str | None = None,
        start_from: str | None = None,
    ) -> "DescriptionStore":
        """Open or create the store in ``out_dir``, defaulting to a new one in the shared directory.

        If the folder contains no collections, the store is seeded from ``start_from``.
        """
        folder = OutputFolder.open(spark, out_dir)
        store_tables = Tables(spark, folder.root)
        should_seed = start_from is not None and not any(
            c.table in store_tables for c in COLLECTIONS
        )
        return cls(folder, Tables(spark, start_from) if should_seed else store_tables)

    def objects(self, collection: Collection) -> DataFrame:
        """Return all objects in a collection, with their source ``file_id`` and ``entry_no``, if any."""
        if collection.table in self.folder:
            return self.folder.read(collection.table)
        schema = SCHEMAS[collection.table] + ", file_id bigint, entry_no int"
        empty_df = no_rows(self.folder.spark, schema)
        return union_all([empty_df, self.origin.or_empty(collection.table)])

    def loaded_objects(self, collection: Collection) -> DataFrame:
        """Return only the objects that were loaded from files."""
        return self.objects(collection).filter("file_id IS NOT NULL")

    def update_indexes(self) -> list[TextIndex]:
        """Sync the text indexes of both collections with the current state of the store."""
        is_written = any(collection.table in self.folder for collection in COLLECTIONS)
        tables = (
            Tables(self.folder.spark, self.folder.root) if is_written else self.origin
        )
        return [
            TextIndex(self.folder, tables, collection).updated()
            for collection in COLLECTIONS
        ]

    def unloaded(self, files: DataFrame) -> DataFrame:
        """Return the files that have not been ingested by a committed load."""
        return self.folder.unwritten("loads", files, FILE_KEY)

    def load(self, files: DataFrame) -> None:
        """Append the objects from files that have not been loaded yet."""
        self.load_parsed(
            checkpoint_to_shared_dir(descriptions.parse(self.unloaded(files)))
        )

    def load_parsed(
        self,
        parsed: DataFrame,
        retain: RetentionPolicy | None = None,
        **extra_changes: TableChange,
    ) -> None:
        """Load new, already parsed files in a single commit with any ``extra_changes``.

        With ``retain``, the collections are rewritten, keeping only the existing objects it selects.
        The commit succeeds only if the counts of new objects written match the load report.
        """
        changes = {c.table: self._appending(parsed, c, retain) for c in COLLECTIONS}
        check = partial(_verify_counts, loads=descriptions.build_load_report(parsed))
        self.folder.commit(
            changes | _build_audit_changes(parsed) | extra_changes, check=check
        )

    def publish(
        self, parsed: DataFrame, tables: DataFrame, **extra_changes: TableChange
    ) -> None:
        """Replace the publications of ``tables`` with these files, each of which has a ``table_id``."""
        incoming = parsed.select("table_id", *FILE_KEY)
        existing = self.folder.read("publications", incoming.schema)
        withdrawn = existing.join(tables, "table_id", "left_semi")
        withdrawn = withdrawn.join(incoming, FILE_KEY, "left_anti")
        active = incoming.unionByName(existing.join(tables, "table_id", "left_anti"))
        extra_changes["publications"] = TableChange(active, replaces_all=True)
        new_files = self.unloaded(parsed.drop("table_id"))
        if withdrawn.isEmpty():
            self.load_parsed(new_files, **extra_changes)
            return
        loads = self.folder.read("loads").join(withdrawn, FILE_KEY, "left_anti")
        loads = TableChange(
            loads.unionByName(descriptions.build_load_report(new_files)),
            replaces_all=True,
        )

        def drop_withdrawn(_: Collection, objects: DataFrame) -> DataFrame:
            return store_objects.join_source_files(objects, withdrawn, "left_anti")

        self.load_parsed(new_files, drop_withdrawn, loads=loads, **extra_changes)

    def merge(self, files: DataFrame) -> DataFrame:
        """Rewrite both collections with only the latest object per key, and return those objects.

        Readers see the previous collections until the new ones are fully written.
        """
        return self._merge(files, replaces_all=True)

    def upsert(self, files: DataFrame) -> None:
        """Incrementally ``merge`` a small batch of files, writing only the affected objects.

        The whole store is rewritten only if it has been appended to since its last merge.
        """
        is_merged = all(self.folder.keys(c.table) == list(c.keys) for c in COLLECTIONS)
        self._merge(files, replaces_all=not is_merged)

    def _appending(
        self, parsed: DataFrame, collection: Collection, retain: RetentionPolicy | None
    ) -> TableChange:
        incoming = store_objects.new_objects(parsed, collection)
        table = collection.table
        can_append = not (
            self.folder.keys(table) if table in self.folder else table in self.origin
        )
        if can_append and retain is None:
            return TableChange(incoming)
        existing = self.objects(collection).join(incoming, "object_id", "left_anti")
        retained = existing if retain is None else retain(collection, existing)
        return TableChange(union_all([incoming, retained]), replaces_all=True)

    def _merge(self, files: DataFrame, replaces_all: bool) -> DataFrame:
        parsed = checkpoint_to_shared_dir(descriptions.parse(self.unloaded(files)))
        changes = _build_audit_changes(parsed)
        merged_dfs = []
        unkeyed_dfs = []
        for collection in COLLECTIONS:
            existing = self.objects(collection)
            keys = list(collection.keys)
            incoming = store_objects.new_objects(parsed, collection)
            if not replaces_all:
                existing = broadcast_or_salted_join(
                    existing, incoming.select(keys).distinct(), keys, "object_id"
                )
            merged = checkpoint_to_shared_dir(
                store_objects.merge(existing, incoming, collection)
            )
            changes[collection.table] = TableChange(
                merged.select(incoming.columns), keys, replaces_all
            )
            merged_dfs.append(store_objects.to_common_schema(merged, collection))
            unkeyed = union_all([incoming, existing]).filter(
                ~store_objects.has_complete_key(collection)
            )
            unkeyed_dfs.append(unkeyed.withColumn("collection", F.lit(collection.name)))
        self.folder.commit(changes | {"unnamed": TableChange(union_all(unkeyed_dfs))})
        return union_all(merged_dfs)
