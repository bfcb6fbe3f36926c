"""Relationships between the columns of a typed table: correlation, association and drift."""

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions.arithmetic import finite_or_null
from tablelore.functions.lists import collection_literal
from tablelore.functions.text import quoted
from tablelore.operators.joins import BROADCAST_BYTES, lookup_join, salted_join
from tablelore.operators.ranking import with_running_totals
from tablelore.operators.typed_values import listed, month_start

PAIR_KEY = ["column_a", "column_b"]
# When joining on value, each salted key holds at most about 1 / _SALT_SHARES of the rows.
_SALT_SHARES = 10_000


def _enumerate_pairs(
    spark: SparkSession, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    return listed(spark, pair=range(len(pairs)), **dict(zip(PAIR_KEY, zip(*pairs))))


def _with_ranks(df: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Add ``ranks_i`` per column ``x_i``; element j is its average rank where ``x_j`` is not null.

    Ranks come from running totals over distinct values, which avoids a global sort of the rows.
    The smallest rank tables are broadcast, up to ``broadcast_bytes`` in total. The rest use a
    salted join to handle skew. Null may be the most skewed key, so it is joined as NaN.
    """
    positions = range(len(df.columns))
    count_cols = [f"with_{j}" for j in positions]
    join_keys = [F.coalesce(name, F.lit(float("nan"))) for name in df.columns]
    counts = (
        df.select("*", F.posexplode(F.array(*join_keys)).alias("place", "value"))
        .groupBy("place", "value")
        .agg(
            F.count("*").alias("count"),
            *[F.count(f"x_{j}").alias(count_cols[j]) for j in positions],
        )
    )
    mean_ranks = F.array(
        *[F.expr(f"{c}_so_far - ({c} - 1) / 2") for c in count_cols]
    ).alias("ranks")
    ranks = with_running_totals(counts, ["place"], ["value"], count_cols)
    ranks = checkpoint_to_shared_dir(
        ranks.select("place", "value", "count", mean_ranks)
    )
    sizes = ranks.groupBy("place").agg(F.count("*"), F.sum("count")).collect()
    row_bytes = 8 * (len(positions) + 4)
    if (
        sum(distinct_count for _, distinct_count, _ in sizes) * row_bytes
        > broadcast_bytes
    ):
        # Duplicate rows need different salts too. Sorting keeps IDs stable across task retries.
        sorted_df = df.sortWithinPartitions(df.columns)
        df = sorted_df.withColumn("spread", F.monotonically_increasing_id())
    for i, distinct_count, row_count in sorted(sizes, key=lambda size: size[1]):
        column_ranks = ranks.filter(F.col("place") == i)
        rank_lookup = column_ranks.select("value", F.col("ranks").alias(f"ranks_{i}"))
        broadcast_bytes -= distinct_count * row_bytes
        if broadcast_bytes >= 0:
            broadcast_lookup = F.broadcast(
                rank_lookup.withColumnRenamed("value", f"x_{i}")
            )
            df = df.join(broadcast_lookup, f"x_{i}", "left")
        else:
            keyed = df.withColumn("value", join_keys[i])
            rows_per_salt = row_count // _SALT_SHARES + 1
            df = salted_join(
                keyed, rank_lookup, ["value"], column_ranks, "spread", rows_per_salt
            )
    null_ranks = {f"ranks_{i}": F.lit(None).cast("array<double>") for i in positions}
    return df if sizes else df.withColumns(null_ranks)


def _pearson(x: str, y: str) -> Column:
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), coefficient)


def compute_correlations(
    df: DataFrame, measures: Sequence[str], broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations over rows where both values are finite."""
    measures = sorted(measures)
    finite_cols = [finite_or_null(F.col(quoted(name))) for name in measures]
    values = df.select([column.alias(f"x_{i}") for i, column in enumerate(finite_cols)])
    pairs = list(combinations(range(len(measures)), 2))
    stack_args = ", ".join(
        f"{pair}, x_{i}, x_{j}, ranks_{i}[{j}], ranks_{j}[{i}]"
        for pair, (i, j) in enumerate(pairs)
    )
    metrics = (
        _with_ranks(values, broadcast_bytes)
        .selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (pair, x, y, rank_x, rank_y)"
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            _pearson("x", "y").alias("correlation"),
            _pearson("rank_x", "rank_y").alias("rank_correlation"),
        )
    )
    pair_names = _enumerate_pairs(df.sparkSession, list(combinations(measures, 2)))
    return (
        pair_names.join(metrics, "pair", "left").fillna({"pair_count": 0}).drop("pair")
    )


def _contingency_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count co-occurrences (``seen``) of values ``a`` and ``b`` per ordered column ``pair``."""
    pair_ids = {pair: n for n, pair in enumerate(permutations(range(len(columns)), 2))}
    string_df = df.selectExpr(
        *[f"string({quoted(c)}) AS x_{i}" for i, c in enumerate(columns)]
    )
    stack_args = [
        f"{n}, {pair_ids[j, i]}, x_{i}, x_{j}"
        for (i, j), n in pair_ids.items()
        if i < j
    ]
    return (
        string_df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (pair, mirror, a, b)"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair", "mirror", "a", "b")
        .agg(F.count("*").alias("seen"))
        .selectExpr("stack(2, pair, a, b, mirror, b, a) AS (pair, a, b)", "seen")
    )


def _exact_product(left: str, right: str) -> Column:
    return F.col(left).cast("decimal(18, 0)") * F.col(right).cast("decimal(18, 0)")


def compute_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Cramer's V and functional dependency strength (a -> b) per ordered column pair."""
    cells = checkpoint_to_shared_dir(_contingency_cells(df, columns))
    by_a = cells.groupBy("pair", "a").agg(
        F.sum("seen").alias("of_a"), F.max("seen").alias("mode")
    )
    by_b = cells.groupBy("pair", "b").agg(F.sum("seen").alias("of_b"))
    a_stats = by_a.groupBy("pair").agg(
        F.sum("of_a").alias("pair_count"),
        (F.sum("mode") / F.sum("of_a")).alias("determination"),
        F.count("*").alias("values_a"),
    )
    pair_stats = a_stats.join(
        by_b.groupBy("pair").agg(F.count("*").alias("values_b")), "pair"
    )
    row_count = F.col("pair_count")
    marginal_product = _exact_product("of_a", "of_b")
    expected = marginal_product.cast("double") / row_count
    # Unobserved cells each add their expected count; derive the sum by subtracting from the total.
    unobserved = (
        _exact_product("pair_count", "pair_count") - F.sum(marginal_product)
    ).cast("double")
    chi_squared = (
        F.sum((F.col("seen") - expected) ** 2 / expected) + unobserved / row_count
    )
    min_dof = F.least("values_a", "values_b") - 1
    with_marginals = lookup_join(
        lookup_join(cells, by_a, ["pair", "a"]), by_b, ["pair", "b"]
    )
    metrics = (
        lookup_join(with_marginals, pair_stats, ["pair"])
        .groupBy(*pair_stats.columns)
        .agg(F.sqrt(F.try_divide(chi_squared, row_count * min_dof)).alias("cramers_v"))
    )
    pair_names = _enumerate_pairs(df.sparkSession, list(permutations(columns, 2)))
    report = pair_names.join(metrics, "pair", "left").fillna({"pair_count": 0})
    return report.select(*PAIR_KEY, "pair_count", "cramers_v", "determination")


def compute_monthly_drift(
    df: DataFrame, columns: Sequence[str], time_column: str
) -> DataFrame:
    """Compute each column's total variation distance between consecutive non-empty months."""
    month = month_start(time_column).alias("month")
    values = F.array(*[F.col(quoted(name)).cast("string") for name in columns])
    counts = df.select(month, F.posexplode(values).alias("place", "value"))
    counts = (
        counts.filter("month IS NOT NULL").groupBy("place", "month", "value").count()
    )
    month_window = Window.partitionBy("place").orderBy("month")
    monthly_totals = counts.groupBy("place", "month").agg(
        F.sum("count").alias("month_rows"),
        F.lag("month").over(month_window).alias("before"),
        F.lead("month").over(month_window).alias("after"),
    )
    # Emit each proportion twice: positive for its own month and negative for the next.
    stack_expr = (
        "stack(2, month, before, count / month_rows, after, month, -count / month_rows)"
    )
    return (
        lookup_join(counts, monthly_totals, ["place", "month"], "inner")
        .selectExpr(
            "place", "value", f"{stack_expr} AS (month_start, previous_month, share)"
        )
        .filter("month_start IS NOT NULL AND previous_month IS NOT NULL")
        .groupBy("place", "month_start", "previous_month", "value")
        .agg(F.sum("share").alias("shift"), (F.count("*") == 1).alias("is_one_sided"))
        .withColumn("column_name", collection_literal(columns)[F.col("place")])
        .groupBy("column_name", "month_start", "previous_month")
        .agg(
            (F.sum(F.abs("shift")) / 2).alias("distance"),
            F.expr("count_if(is_one_sided AND shift > 0)").alias("new_values"),
            F.expr("count_if(is_one_sided AND shift < 0)").alias("lost_values"),
        )
    )
