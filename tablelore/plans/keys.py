"""Jobs that discover and validate keys and traverse foreign key relationships."""

from pyspark.sql import DataFrame, SparkSession

from tablelore.operators import keys
from tablelore.operators.composite_keys import find_minimal_keys
from tablelore.plans.inputs import COLUMN_ID_FIELDS, read_warehouse
from tablelore.plans.moving_company import FOREIGN_KEY_LINKS
from tablelore.sources.tables import Tables


def pk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-column primary key candidates for each warehouse table."""
    candidates = keys.find_primary_key_candidates(*read_warehouse(spark, data_dir))
    return candidates.select(*COLUMN_ID_FIELDS, "total_rows", "is_preferred")


def composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each warehouse table's smallest unique key of up to three columns."""
    return find_minimal_keys(*read_warehouse(spark, data_dir))


def fk_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the typed tables' expected foreign keys for orphaned records."""
    source = Tables(spark, data_dir)
    table_names = {
        column.partition(".")[0] for link in FOREIGN_KEY_LINKS for column in link
    }
    return keys.check_referential_integrity(
        {name: source[name] for name in table_names}, FOREIGN_KEY_LINKS
    )


def fk_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer undeclared foreign keys within each database from column values alone."""
    return keys.discover_foreign_keys(*read_warehouse(spark, data_dir))


def suggest_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely target of each discovered foreign key, in the description format."""
    columns, rows = read_warehouse(spark, data_dir)
    return keys.suggest_foreign_key_targets(
        columns, keys.discover_foreign_keys(columns, rows)
    )


def check_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary and foreign keys declared in descriptions against warehouse rows."""
    stored_columns = Tables(spark, data_dir)["stored_columns"]
    return keys.check_declared_keys(stored_columns, *read_warehouse(spark, data_dir))


def join_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables connected by declared foreign keys into subject areas."""
    return keys.find_join_groups(Tables(spark, data_dir)["stored_columns"])


def join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest join path from each table to every table reachable via foreign keys."""
    return keys.find_join_paths(Tables(spark, data_dir)["stored_columns"])
