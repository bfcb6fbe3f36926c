"""Extend the smallest input tables with edge-case rows. All added rows are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa

from tests.support import add_parquet_file, timestamp_at, data_dir, read_input_table

NAN, INF = float("nan"), float("inf")
FIRST_ID = 900_000

JSON_TEXTS = [
    None,
    "",
    " ",
    "{}",
    " [ ] ",
    "null",
    "7",
    '"text"',
    "[1,]",
    '{"a": 1,}',
    "NaN",
    "{'a': 1}",
    '{"a": 1, "a": 2}',
    '{"a": 1} {"b": 2}',
    "1] , [2",
    '1, "b": 2',
    '["a", null]',
    '["a", 1]',
    '["a", "b"]',
    '"[\\"quoted\\"]"',
    '{"table": 5, "column": "x"}',
    '{"table": "", "column": ""}',
    '{"table": "odd.branch_list"}',
    '{"table": "odd.branch_list", "column": "Row Id"}',
    '{"table": "odd.codes", "column": "code"}',
    '{"table": "odd.empty", "column": "code"}',
]
CELLS = [
    None,
    "",
    " ",
    "0",
    "007",
    "-5",
    "+3",
    "3",
    "-8",
    "1.",
    ".5",
    "1e3",
    "1_000",
    "12\n",
    " 12 ",
    "NaN",
    "true",
    "false",
    "False",
    "2024-01-02x",
    "01/02/2024",
    "ZH",
    "zh",
    "Fenhaxé",
    "٣",
    "Two  Words\tMore",
    "a",
    "\N{PACKAGE}" * 20,
    "\uffee",
    "a_b%c",
    "N/A",
]
COLUMN_NAMES = [
    "Row Id",
    "estate",
    "City.Name",
    "is_active",
    "leads",
    "time_zone_id",
    "crew_rate",
    "name",
    "name",
    "GPSFix",
    "_id",
    "123",
    "AB1c",
    "über_amt",
    "a__b_",
    "STEP",
    "",
    "`",
]


def _make_moves() -> list[dict]:
    numbers = [0.0, -0.0, NAN, NAN, INF, -INF, None, 1e12]
    rows = [
        {
            "move_id": FIRST_ID,
            "branch_id": None if index % 2 else 9999,
            "svc_dt": date(2019, 2, 28),
            "move_status": ["", " ", None][index % 3],
            "origin_city": "FENHAXÉ",
            "labor_hrs": number,
            "revenue_amt": Decimal("-0.50"),
            "updated_at": timestamp_at(-(10**6)),
            "loaded_at": timestamp_at(-(10**6) + 168 * 60 + index // 4 * 1e-6),
        }
        for index, number in enumerate(numbers)
    ]
    minimal_row = {
        "move_id": FIRST_ID,
        "updated_at": timestamp_at(10**7),
        "loaded_at": timestamp_at(10**7),
    }
    shifted_rows = [
        minimal_row | {"svc_tier": "x"},
        minimal_row | {"cust_segment": "x"},
    ]
    return (
        rows
        + rows
        + shifted_rows
        + [minimal_row | {"labor_hrs": zero} for zero in (0.0, -0.0)]
    )


def _make_shippers() -> list[dict]:
    goods_lists = [
        None,
        [],
        [None],
        [None, None],
        [{}],
        [{"kind": ""}, {"qty": 1}],
        [{"qty": 1}, {"kind": ""}],
    ]
    return [
        {
            "shipper_id": FIRST_ID + index,
            "address": {} if goods else None,
            "goods": goods,
            "phones": [""],
        }
        for index, goods in enumerate(goods_lists)
    ]


def _make_catalog_entries() -> list[dict]:
    def make_column(name, data_type):
        return {"col_name": name, "col_type": data_type}

    schema_versions = {
        -3: [make_column("a", "int"), None, make_column(None, "int")],
        1: [make_column("a", None), make_column("a", "int"), make_column("b", None)],
        1023: [
            make_column("b", None),
            make_column("a", None),
            make_column("a", "date"),
        ],
        1024: None,
        5000: [make_column("A", "int")],
        5001: [],
        9000: [None, make_column("c", "int")],
    }
    table = {
        "database_name": "odd",
        "table_name": "codes",
        "create_time": timestamp_at(0),
    }
    history = [
        table | {"table_id": FIRST_ID, "version_no": version, "table_columns": columns}
        for version, columns in schema_versions.items()
    ]
    name_variants = [
        table
        | {
            "table_id": FIRST_ID + index,
            "version_no": 1,
            "table_name": name,
            "table_params": {},
        }
        for index, name in enumerate(["codes", "des", "odd.codes", "%", "", "Ünder"], 1)
    ]
    return history + history + name_variants


def _make_warehouse_tables() -> tuple[list[dict], list[dict]]:
    n_columns = len(COLUMN_NAMES)
    mixed_rows = [
        [str(row)]
        + [CELLS[row * (col + 1) % len(CELLS)] for col in range(1, n_columns)]
        for row in range(160)
    ]
    tables = {
        "branch_list": (COLUMN_NAMES, mixed_rows),
        "codes": (
            ["code", "ref", "near", "far"],
            [[str(n), str(n % 10), str(n - 2), str(n - 3)] for n in range(20)],
        ),
        "ragged": (
            ["status", "b"],
            [None, [], [""], ["x", "y", "surplus"], ["x", "y", "surplus"]],
        ),
        "single": (["a", "b"], [[None, ""]]),
        "empty": (["code", "state"], []),
    }
    columns, rows = [], []
    for table_id, (table_name, (column_names, table_rows)) in enumerate(
        tables.items(), FIRST_ID
    ):
        table = {"table_id": table_id, "table_schema": "odd", "table_name": table_name}
        for position, column in enumerate(column_names, 1):
            data_type = [None, "INTEGER", "decimal(3,1)", "varchar"][position % 4]
            columns.append(
                table
                | {
                    "column_name": column,
                    "ordinal_position": position,
                    "data_type": data_type,
                }
            )
        rows += [{"table_id": table_id, "cells": cells} for cells in table_rows]
    rows.append({"table_id": -1, "cells": ["of no table"]})
    return columns, [
        row | {"row_id": n, "fetched_at": timestamp_at(0)}
        for n, row in enumerate(rows, FIRST_ID)
    ]


def _make_agent_replies() -> list[dict]:
    texts_by_step = {
        "description": [
            None,
            "```yaml```",
            "```yaml\nunclosed DatasetMetadata: x ",
            "``` ```yaml a ```yaml b ```",
            "````yaml\r\n\ta\f\n````",
            "datasetmetadata: no",
        ],
        "validation": [
            *JSON_TEXTS,
            "} {",
            "see DatasetMetadata: {x}\n",
            '[{"validation_status": "APPROVED"}]',
            'ok {"validation_status": "APPROVED",\n"overall_quality_score": "9"} bye',
            '{"validation_status": 1, "overall_quality_score": 1e1}',
        ],
        "name": [
            None,
            "no braces",
            "{broken}",
            '{"business_name": "", "confidence": 3, "alternatives": [1]}',
            '{"business_name": ["x"], "confidence": "", "alternatives": ["a", ""]}',
        ],
        "discovery": [
            '{"column_details": []}',
            '{"column_details": {"name": 1, "none": null, "": {}}}',
            '{"column_details": {"Row Id": {"statistics": {"null_percentage": 5}}}}',
            '{"column_details": {"Row Id": {"statistics": {"null_percentage": 5.01}}}}',
        ],
    }
    replies = [
        {
            "run_id": FIRST_ID + run,
            "table_id": FIRST_ID,
            "step": step,
            "column_name": COLUMN_NAMES[run] if step == "name" else None,
            "reply_text": texts[run % len(texts)],
        }
        for step, texts in texts_by_step.items()
        for run in range(40 if step == "description" else len(texts))
    ]
    replies.append(replies[0] | {"step": "Validation", "table_id": -1})
    return [
        r | {"reply_id": n, "replied_at": timestamp_at(0)}
        for n, r in enumerate(replies, FIRST_ID)
    ] * 2


def _vectors() -> list:
    unit_vector = [1.0] + [0.0] * 63
    invalid_vectors = [[value] + [1.0] * 63 for value in (NAN, INF, -INF, None)]
    return [
        None,
        [],
        [0.0] * 64,
        [1.0] * 65,
        *invalid_vectors,
        [3.0, 4.0] + [0.0] * 62,
    ] + [
        [x * scale for x in unit_vector]
        for scale in (1, 1e-30, 1e30, 7, 1, 1, 1, 1, 1, 1, -1)
    ]


def _make_store_tables() -> tuple[list[dict], list[dict], list[dict]]:
    vectors = _vectors()
    parent_tables = [
        "odd.codes",
        "odd.branch_list",
        "ODD.Codes",
        "codes",
        "",
        None,
        "odd.empty",
    ]
    column_names = ["code", "ref", "Row Id", "name", "CODE", "__", "", None, "far"]
    labels = [
        "Crew Size",
        "Crew ID",
        "",
        None,
        "On-time Arrival",
        "code",
        "\N{KELVIN SIGN}elvin",
    ]
    columns, datasets = [], []
    for n in range(130):
        common_fields = {
            "object_id": FIRST_ID + n,
            "created_at": timestamp_at(n % 2),
            "description": CELLS[n % len(CELLS)],
            "embedding": vectors[n % len(vectors)],
        }
        json_text = JSON_TEXTS[n % len(JSON_TEXTS)]
        parent = parent_tables[n % len(parent_tables)]
        datasets.append(
            common_fields
            | {
                "full_table_name": parent,
                "answerable_questions": json_text,
                "llm_hints": json_text,
            }
        )
        columns.append(
            common_fields
            | {
                "parent_table": parent,
                "column_name": column_names[n % len(column_names)],
                "data_type": ["INT", "string", None][n % 3],
                "business_name": labels[n // 3 % len(labels)],
                "semantic_type": labels[n // 5 % len(labels)],
                "sample_values": None if n % 5 == 0 else CELLS[n % 7 : n % 11] * 2,
                "foreign_key_info": json_text,
                "is_primary_key": [True, None][n % 2],
            }
        )
    search_texts = [
        None,
        "",
        "?!",
        "two WORDS, more; two words more",
        "kelvin elvin crew size size",
        "fenhaxé office",
    ]
    requests = [
        {
            "request_id": FIRST_ID + n,
            "requested_at": timestamp_at(0),
            "search_type": [None, "Column_Similarity", "dataset_context"][n % 3],
            "search_context": search_texts[n % len(search_texts)],
            "embedding": vector,
        }
        for n, vector in enumerate(vectors)
    ]
    return datasets, columns, requests * 2


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all input tables and their edge-case rows to `output_dir` and return its path."""
    extra_rows = {
        "moves": _make_moves(),
        "shippers": _make_shippers(),
        "catalog_entries": _make_catalog_entries(),
        "agent_replies": _make_agent_replies(),
    }
    extra_rows["schema_columns"], extra_rows["warehouse_rows"] = (
        _make_warehouse_tables()
    )
    (
        extra_rows["stored_datasets"],
        extra_rows["stored_columns"],
        extra_rows["search_requests"],
    ) = _make_store_tables()
    for path in Path(data_dir("sf0.001")).glob("*.parquet"):
        input_table = read_input_table(path.stem, "sf0.001")
        add_parquet_file(output_dir, path.stem, input_table)
        if path.stem in extra_rows:
            add_parquet_file(
                output_dir,
                path.stem,
                pa.Table.from_pylist(extra_rows[path.stem], input_table.schema),
            )
    return str(output_dir)
