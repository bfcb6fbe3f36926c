"""Jobs that compute exact, approximate or incremental profiles of typed tables."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir, in_small_tasks
from tablelore.operators import incremental, sketches, typed_profile
from tablelore.operators.joins import union_all
from tablelore.operators.typed_values import cell_count
from tablelore.plans.moving_company import (
    FACT_TABLE,
    HIGH_CARDINALITY_COLUMNS,
    MEASURES,
    SALES_TABLES,
)
from tablelore.sources.output import TableChange, OutputFolder
from tablelore.sources.tables import Tables


def column_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = FACT_TABLE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build nested reports for some or all columns of a table. Writes ``column_reports`` as JSON.

    The table is looked up in ``data_dir``, then in the session catalog. An unknown table or
    column produces a report with status 'failed' and the failure reason.
    """
    table_df = Tables(spark, data_dir).find(table)
    reports = checkpoint_to_shared_dir(
        typed_profile.column_reports(spark, table_df, table, columns)
    )
    output = OutputFolder.open(spark, out_dir)
    output.upsert("column_reports", reports, ["table_name", "column_name"], "json")
    return reports


def column_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = FACT_TABLE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``column_reports`` and return flattened statistics and insights per profiled column."""
    reports = column_reports(spark, data_dir, out_dir, table, columns)
    return reports.filter("status = 'success'").select(
        "column_name",
        "statistics.total_rows",
        "statistics.non_null_count",
        "statistics.distinct_count",
        "statistics.null_percentage",
        "statistics.cardinality_ratio",
        "value_distribution.value_count",
        "value_distribution.top_values_coverage",
        "business_insights.data_quality",
        "business_insights.business_pattern",
        "business_insights.analytical_utility",
    )


def value_distribution(
    spark: SparkSession,
    data_dir: str,
    table: str = FACT_TABLE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the 20 most frequent values of each column, with their percentage of all rows."""
    distributions = typed_profile.distributions(Tables(spark, data_dir)[table], columns)
    return distributions.select("column_name", F.inline("top_values"))


def top_values_all_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SALES_TABLES
) -> DataFrame:
    """Run ``value_distribution`` for every column of the given tables."""
    return union_all(
        value_distribution(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    )


def column_stats(
    spark: SparkSession,
    data_dir: str,
    table: str = FACT_TABLE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute exact counts, ratios and a quality grade per column, without ranking values."""
    return typed_profile.column_statistics(Tables(spark, data_dir)[table], columns)


def profile_all_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SALES_TABLES
) -> DataFrame:
    """Compute exact statistics for every column of the given tables."""
    source = Tables(spark, data_dir)
    return typed_profile.database_statistics(
        {name: source[name] for name in tables}
    ).select(
        "table_name",
        "column_name",
        "total_rows",
        "non_null_count",
        "null_count",
        "distinct_count",
        "null_percentage",
        "non_null_ratio",
        "cardinality_ratio",
    )


def profile_by_branch(
    spark: SparkSession,
    data_dir: str,
    table: str = FACT_TABLE,
    group: str = "branch_id",
) -> DataFrame:
    """Compute column statistics per branch to identify branches with lower data quality."""
    return typed_profile.grouped_statistics(
        Tables(spark, data_dir)[table], group
    ).select(
        group,
        "column_name",
        "total_rows",
        "non_null_count",
        "distinct_count",
        "null_percentage",
        "overall_null_percentage",
        "data_quality",
    )


def nested_column_profile(
    spark: SparkSession, data_dir: str, table: str = "shippers"
) -> DataFrame:
    """Compute counts for struct and array columns and for their nested fields and elements."""
    return typed_profile.nested_statistics(Tables(spark, data_dir)[table])


def merge_loads(
    state: OutputFolder,
    rows: DataFrame,
    time_column: str = "loaded_at",
    loads_per_commit: int = 12,
) -> DataFrame:
    """Merge the monthly loads in ``rows`` into a saved profile and return the profile by month.

    Months already merged with the same rows are skipped, so ``rows`` may be only the new loads or
    the full table, and loads may be replayed or arrive out of order. A month that has gained rows
    is merged again and must be supplied in full. A backlog is committed in batches of
    ``loads_per_commit`` loads, so an interruption loses at most one batch.
    """

    def read_state() -> tuple[DataFrame, DataFrame]:
        load_sizes = state.read("load_sizes", incremental.LOAD_SIZES_SCHEMA)
        return load_sizes, state.read("first_seen", incremental.FIRST_SEEN_SCHEMA)

    load_sizes, first_seen = read_state()
    pending_months = incremental.find_months_to_merge(rows, time_column, load_sizes)
    for batch_months in batched(pending_months, loads_per_commit):
        batch_df = rows.filter(incremental.within_months(time_column, batch_months))
        first_seen_updates = incremental.find_first_seen_values(
            batch_df, time_column, first_seen
        )
        load_sizes_change = TableChange(
            incremental.load_sizes(batch_df, time_column), ["load_month"]
        )
        with in_small_tasks(state.spark, cell_count(batch_df) + first_seen.count()):
            state.commit(
                {
                    "load_sizes": load_sizes_change,
                    "first_seen": TableChange(first_seen_updates),
                }
            )
        load_sizes, first_seen = read_state()
    return incremental.profile_by_month(load_sizes, first_seen)


def incremental_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = FACT_TABLE,
    time_column: str = "loaded_at",
) -> DataFrame:
    """Compute a table's exact profile as of each monthly load. Persists state in ``out_dir``."""
    state = OutputFolder.open(spark, out_dir)
    return merge_loads(state, Tables(spark, data_dir)[table], time_column).select(
        "load_month",
        "column_name",
        "total_rows",
        "non_null_count",
        "distinct_count",
        "new_values",
        "null_percentage",
    )


def profile_approx(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = (FACT_TABLE, "lineitem")
) -> DataFrame:
    """Compute a low-cost profile with exact null counts and approximate distinct counts."""
    source = Tables(spark, data_dir)
    return union_all(
        sketches.approximate_statistics(source[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    )


def frequent_values_approx(
    spark: SparkSession, data_dir: str, table: str = FACT_TABLE
) -> DataFrame:
    """Find heavy hitters (values in over 1% of rows) without counting every distinct value."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir)[table])


def distinct_rollup_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = FACT_TABLE,
    columns: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    time_column: str = "loaded_at",
) -> DataFrame:
    """Estimate distinct counts per month, per year and overall. Writes ``monthly_summaries``.

    Counts are derived from the saved sketches, so the table only needs to hold the latest months.
    """
    monthly_sketches = sketches.build_monthly_sketches(
        Tables(spark, data_dir)[table], columns, time_column
    )
    output = OutputFolder.open(spark, out_dir)
    key_columns = ["column_name", "month"]
    output.upsert("monthly_summaries", monthly_sketches, key_columns)
    return sketches.roll_up_sketches(output.read("monthly_summaries"))


def numeric_distribution_approx(
    spark: SparkSession,
    data_dir: str,
    table: str = FACT_TABLE,
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute the range and approximate percentiles of continuous measures."""
    return sketches.estimate_percentiles(Tables(spark, data_dir)[table], columns)
