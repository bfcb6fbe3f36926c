"""Render description documents as YAML with Spark expressions, and parse them one at a time."""

import sys
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.description_format import COLUMNS, DATASETS, Collection, Field

# Characters that JSON leaves unescaped but YAML rejects or treats as a line break.
_UNPRINTABLE = r"[\x7F-\x9F\u2028\u2029\uFEFF\uFFFE\uFFFF]"

# The C loader recurses once per level, so deeper documents could overflow the worker's stack.
MAX_SAFE_DEPTH = 2000
_NESTING_INDICATORS = "[{-?:"


def _format_scalar(value: Column) -> Column:
    """Serialize a value as JSON, which YAML parses to the same value."""
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)\A\[(.*)\]\z", 1)


def _escape_unprintable(text: Column) -> Column:
    def escape(acc: Column, character: Column) -> Column:
        return F.replace(acc, character, F.format_string("\\u%04X", F.ascii(character)))

    is_safe_ascii = (F.octet_length(text) == F.length(text)) & ~text.contains("\x7f")
    unprintable_chars = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_UNPRINTABLE), 0)
    )
    return F.when(is_safe_ascii, text).otherwise(
        F.aggregate(unprintable_chars, text, escape)
    )


def _format_mapping(fields: Mapping[str, Column], first_indent: str) -> Column:
    parts = []
    for key, value in fields.items():
        indent = " " * len(first_indent) if parts else first_indent
        parts += [F.lit(f"\n{indent}{key}: "), _format_scalar(value)]
    return F.concat(*parts)


def render_description_yaml(
    dataset: Mapping[str, Column],
    columns: Column,
    build_entry: Callable[[Column], Mapping[str, Column]],
) -> Column:
    """Render a YAML document with the dataset fields and one entry per element of ``columns``."""
    header = F.concat(
        F.lit(f"{DATASETS.name}:"),
        _format_mapping(dataset, "  "),
        F.lit(f"\n{COLUMNS.name}:"),
        F.when(F.size(columns) > 0, "").otherwise(" []"),
    )
    entries = F.transform(
        columns, lambda column: _format_mapping(build_entry(column), "  - ")
    )
    blocks = F.concat(F.array(header), entries, F.lit(["\n"]))
    return F.array_join(F.transform(blocks, _escape_unprintable), "")


def build_section_fields(
    collection: Collection, get_value: Callable[[str], Column]
) -> dict[str, Column]:
    """Map each key of a section to the value ``get_value`` returns for its store column."""
    return {field.key: get_value(field.column) for field in collection.fields}


def _entry_type(collection: Collection) -> str:
    fields = ", ".join(
        f"{field.column}: {field.sql_type}" for field in collection.fields
    )
    diagnostics = (
        "is_mapping: boolean, mistyped: map<string, string>, mixed_list: array<string>"
    )
    return f"struct<{diagnostics}, {fields}>"


# Schema of the record returned by ``decode``. ``mistyped`` maps a key to its value's actual type.
# ``mixed_list`` holds the non-null items of a mistyped list, with non-strings replaced by null.
DECODED_SCHEMA = f"fault string, dataset {_entry_type(DATASETS)}, entries array<{_entry_type(COLUMNS)}>"


def _matches_field_type(value: object, field: Field) -> bool:
    if isinstance(field.default, tuple):
        return isinstance(value, list) and all(isinstance(item, str) for item in value)
    return isinstance(value, type(field.default))


def _decode_entry(node: object, collection: Collection) -> dict:
    entry = {"is_mapping": isinstance(node, dict), "mistyped": []}
    for field in collection.fields if entry["is_mapping"] else ():
        value = node.get(field.key)
        if _matches_field_type(value, field):
            entry[field.column] = value
        elif value is not None:
            entry["mistyped"].append((field.key, type(value).__name__))
            if isinstance(field.default, tuple) and isinstance(value, list):
                items = [item for item in value if item is not None]
                entry["mixed_list"] = [
                    item if isinstance(item, str) else None for item in items
                ]
    return entry


def _exceeds_max_depth(yaml, body: str, loader: type) -> bool:
    if sum(map(body.count, _NESTING_INDICATORS)) <= MAX_SAFE_DEPTH:
        return False
    depth = 0
    for event in yaml.parse(body, loader):
        depth += isinstance(event, yaml.CollectionStartEvent)
        depth -= isinstance(event, yaml.CollectionEndEvent)
        if depth > MAX_SAFE_DEPTH:
            if event.flow_style and not any(bracket in body for bracket in "]}"):
                raise yaml.YAMLError("the brackets are never closed")
            return True
    return False


def _load(yaml, body: str) -> object:
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    if not _exceeds_max_depth(yaml, body, loader):
        return yaml.load(body, loader)

    class PythonComposer(yaml.composer.Composer):
        """PyYAML's pure-Python composer, whose frames use the heap instead of the C stack."""

        anchors = {}

    class DeepLoader(PythonComposer, loader):
        __init__ = loader.__init__

    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(
        original_limit + 3 * sum(map(body.count, _NESTING_INDICATORS))
    )
    try:
        return yaml.load(body, DeepLoader)
    finally:
        sys.setrecursionlimit(original_limit)


def decode(body: str | None) -> dict:
    """Parse the known fields of a description document, or report why it is invalid in ``fault``."""
    try:
        import yaml
    except ImportError as import_error:
        raise ImportError(
            "Reading descriptions needs PyYAML on the executors."
        ) from import_error
    try:
        document = _load(yaml, body or "")
    except Exception as error:
        # Invalid dates and misused tags raise built-in exceptions rather than YAMLError.
        return {"fault": "invalid YAML: " + " ".join(str(error).split())}
    if not isinstance(document, dict):
        return {
            "fault": (
                "empty document" if document is None else "the document is no mapping"
            )
        }
    missing_sections = [
        name for name in (DATASETS.name, COLUMNS.name) if name not in document
    ]
    if missing_sections:
        return {"fault": "missing section: " + ", ".join(missing_sections)}
    columns = document[COLUMNS.name]
    return {
        "dataset": _decode_entry(document[DATASETS.name], DATASETS),
        "entries": (
            [_decode_entry(node, COLUMNS) for node in columns]
            if isinstance(columns, list)
            else None
        ),
    }
