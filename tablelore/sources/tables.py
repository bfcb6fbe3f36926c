"""Read input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelore.functions.text import quoted
from tablelore.sources import folders
from tablelore.sources.output import OutputFolder, no_rows

# Table schemas that the jobs depend on. All other schemas are inferred from the files.
SCHEMAS = {
    "catalog_entries": """
        table_id bigint, version_no int, database_name string, table_name string,
        create_time timestamp_ntz, update_time timestamp_ntz,
        table_params struct<table_comment: string, classification: string>,
        table_columns array<struct<col_name: string, col_type: string, col_comment: string>>,
        partition_keys array<struct<col_name: string, col_type: string, col_comment: string>>""",
    "schema_columns": """
        table_id bigint, table_schema string, table_name string, column_name string,
        data_type string, is_nullable string, ordinal_position int, column_default string,
        column_comment string""",
    "warehouse_rows": """
        row_id bigint, table_id bigint, fetched_at timestamp_ntz, cells array<string>""",
    "glossary": """
        kind string, code string, meaning string, synonyms array<string>""",
    "agent_replies": """
        reply_id bigint, run_id bigint, table_id bigint, step string, column_name string,
        replied_at timestamp_ntz, reply_text string""",
    "description_files": """
        file_id bigint, file_path string, modified_at timestamp_ntz, body string""",
    "stored_datasets": """
        object_id bigint, created_at timestamp_ntz, table_name string, full_table_name string,
        description string, answerable_questions string, llm_hints string, data_owner string,
        source_system string, embedding array<float>""",
    "stored_columns": """
        object_id bigint, created_at timestamp_ntz, column_name string, data_type string,
        parent_table string, description string, business_name string, semantic_type string,
        sql_usage_pattern string, sample_values array<string>, foreign_key_info string,
        is_primary_key boolean, data_classification string, embedding array<float>""",
    "search_requests": """
        request_id bigint, requested_at timestamp_ntz, search_type string, search_context string,
        embedding array<float>""",
}


def _quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".", 1)))


@dataclass(frozen=True)
class Tables:
    """Dict-style access to the tables in a folder: ``Tables(spark, folder)["schema_columns"]``.

    A table committed to this folder by a job takes precedence over the Parquet input of the same
    name, so one job's output can be the next job's input.
    """

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        input_exists = folders.exists(self.spark, f"{self.folder}/{name}.parquet")
        return input_exists or name in OutputFolder(self.spark, self.folder)

    def __getitem__(self, name: str) -> DataFrame:
        output = OutputFolder(self.spark, self.folder)
        if name in output:
            return output.read(name)
        return self.spark.read.load(
            f"{self.folder}/{name}.parquet", "parquet", SCHEMAS.get(name)
        )

    def knows(self, name: str) -> bool:
        """Return whether the table exists in the folder or the session catalog."""
        return name in self or self.spark.catalog.tableExists(_quote_table_name(name))

    def find(self, name: str) -> DataFrame | None:
        """Look up a table in the folder, then in the session catalog. Return None if not found."""
        if name in self:
            return self[name]
        return self.spark.table(_quote_table_name(name)) if self.knows(name) else None

    def or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its declared schema if it is missing."""
        return self[name] if name in self else no_rows(self.spark, SCHEMAS[name])

    def stream(
        self,
        name: str,
        schema: StructType | str | None = None,
        batch_bytes: int = 64 << 30,
    ) -> DataFrame:
        """Read the table as a file stream, with about ``batch_bytes`` bytes per micro-batch."""
        reader = self.spark.readStream.schema(schema or SCHEMAS[name])
        # The braces turn the path into a glob, which can match a single file as well as a folder.
        glob_pattern = f"{self.folder}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(glob_pattern)
