"""Test composite key discovery against brute force, and foreign key discovery at its thresholds."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from tablelore.operators.composite_keys import find_minimal_keys
from tablelore.operators.keys import discover_foreign_keys
from tablelore.plans import keys
from tablelore.plans.inputs import read_warehouse
from tests.support import (
    write_warehouse_tables,
    assert_same_rows,
    data_dir,
    index_by_key,
    records,
    get_operator_row_counts,
    run_reference_sql,
)


def find_keys_brute_force(columns_df, rows_df):
    positions = defaultdict(list)
    tables = defaultdict(list)
    for column in records(columns_df):
        positions[column["table_id"]].append(column["ordinal_position"])
    for row in records(rows_df):
        tables[row["table_id"]].append(dict(enumerate(row["cells"] or [], 1)))

    def find_smallest_key(table, non_null_positions):
        for size in (1, 2, 3):
            for key in combinations(non_null_positions, size):
                if len({tuple(row[p] for p in key) for row in table}) == len(table):
                    return {"key_size": size, "key_positions": list(key)}
        return {"key_size": None, "key_positions": None}

    for table_id in positions.keys() & tables.keys():
        table = tables[table_id]
        non_null_positions = [
            p
            for p in sorted(positions[table_id])
            if all(r.get(p) is not None for r in table)
        ]
        yield {"table_id": table_id, "total_rows": len(table)} | find_smallest_key(
            table, non_null_positions
        )


@pytest.fixture(scope="module")
def tricky(tmp_path_factory):
    rng = random.Random(2)

    def make_table(rows):
        return [f"c{n}" for n in range(len(rows[0]))], [
            [str(cell) for cell in row] for row in rows
        ]

    def make_near_unique_table(width, unique_key):
        """Build a table with one duplicate per three-column combination except ``unique_key``."""
        non_unique_keys = [
            key for key in combinations(range(width), 3) if key != unique_key
        ]
        colliding_rows = [
            [n if pos in key else -n for pos in range(width)]
            for n, key in enumerate(non_unique_keys, 1)
        ]
        return make_table([[n] * width for n in range(1, 80)] + colliding_rows)

    tables = {
        "db.grid": make_table([(0, *point) for point in product(range(4), repeat=3)]),
        "db.needs_four": make_table(list(product(range(3), repeat=4))),
        "db.one_repeat": make_table([(n, n * 2, n % 7) for n in [*range(99), 50]]),
        "db.last_set": make_near_unique_table(6, (3, 4, 5)),
        "db.no_set": make_near_unique_table(5, None),
        "db.last_pair": make_table(
            [[n] * 3 for n in range(5000)] + [(1, 1, "x"), (2, "y", 2)]
        ),
        "db.wide": make_table(
            [[rng.randrange(5) for _ in range(40)] for _ in range(34)]
        ),
        "db.glued": make_table([("a", "bc"), ("ab", "c"), ("a", "c"), ("", "")]),
        "db.nulls": (["a", "b", "c"], [["1", "x", "p"], [None, "x", "q"], ["3", "y"]]),
        "db.one_row": (["a", "b"], [[None, ""]]),
        "db.no_cells": (["a"], [None]),
        "db.no_rows": (["a"], []),
    }
    for i in range(20):
        width, row_count = rng.randrange(2, 5), rng.randrange(5, 30)
        cells = [
            [rng.randrange(row_count) for _ in range(width)] for _ in range(row_count)
        ]
        tables[f"db.narrow{i}"] = make_table(cells)
    return write_warehouse_tables(tmp_path_factory.mktemp("keys"), tables)


@pytest.mark.parametrize("sample_rows", [3, 500, 10_000])
def test_composite_keys_are_independent_of_sample_size(spark, tricky, sample_rows):
    warehouse = read_warehouse(spark, tricky)
    actual_df = find_minimal_keys(*warehouse, sample_rows)
    assert_same_rows(records(actual_df), list(find_keys_brute_force(*warehouse)))


def test_composite_keys_match_brute_force_on_input_tables(spark):
    expected = list(find_keys_brute_force(*read_warehouse(spark, data_dir("sf0.01"))))
    assert {row["key_size"] for row in expected} == {None, 1, 2, 3}
    assert_same_rows(records(keys.composite_keys(spark, data_dir("sf0.01"))), expected)


def test_foreign_keys_require_min_cardinality_min_inclusion_and_same_database(
    spark, tmp_path
):
    def make_single_column_table(values):
        return ["c"], [[str(value)] for value in values]

    folder = write_warehouse_tables(
        tmp_path,
        {
            "db.parent": make_single_column_table([*range(20), ""]),
            "db.nine_of_ten": make_single_column_table([*range(11, 21), 11, ""]),
            "db.eight_of_nine": make_single_column_table([*range(12, 21), 12, ""]),
            "db.four_values": make_single_column_table([1, 1, 2, 3, 4, ""]),
            "other.copy": make_single_column_table(range(20)),
        },
    )
    actual = index_by_key(
        keys.fk_discovery(spark, folder), "child_table_id", "parent_table_id"
    )
    assert {pair: row["inclusion"] for pair, row in actual.items()} == {(2, 1): 0.9}


def test_foreign_keys_match_reference_sql_for_overlapping_ranges(spark, tmp_path):
    rng, tables = random.Random(3), {}
    for i in range(40):
        ids = rng.sample(range(30), rng.randrange(5, 30))
        tables[f"db.t{i}"] = (
            ["id", "ref"],
            [[str(n), str(rng.randrange(12))] for n in ids],
        )
    folder = write_warehouse_tables(tmp_path, tables)
    assert_same_rows(
        records(keys.fk_discovery(spark, folder)),
        run_reference_sql(folder, "fk_discovery"),
    )
    chunked_df = discover_foreign_keys(*read_warehouse(spark, folder), chunk_groups=4)
    assert_same_rows(records(chunked_df), run_reference_sql(folder, "fk_discovery"))


def test_nested_id_ranges_do_not_cause_join_explosion(spark, tmp_path):
    tables = {
        f"db.t{size}": (["id"], [[str(n)] for n in range(size)])
        for size in range(5, 155)
    }
    folder = write_warehouse_tables(tmp_path, tables)
    actual_df = keys.fk_discovery(spark, folder)
    actual = [row.asDict() for row in actual_df.collect()]
    assert_same_rows(actual, run_reference_sql(folder, "fk_discovery"))
    assert (
        len(actual) <= max(get_operator_row_counts(actual_df, "Join")) < 3 * len(actual)
    )
