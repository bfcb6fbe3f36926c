"""Python reference implementation for loading and validating a description document."""

import yaml

from tablelore.description_format import COLUMNS, DATASETS
from tests.support import is_strict_json


def parse_sections(body):
    try:
        document = yaml.load(body, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
        return document["DatasetMetadata"], document["Column"]
    except Exception:
        return None


def _load_entry(entry, collection):
    if not isinstance(entry, dict):
        return None
    row = {}
    for field in collection.fields:
        default = [] if field.key == "sampleValues" else field.default
        value = default if entry.get(field.key) is None else entry[field.key]
        if type(value) is not type(default):
            return None
        if default == [] and {type(item) for item in value} - {str}:
            return None
        row[field.column] = value
    return row


def datasets(body):
    row = _load_entry((parse_sections(body) or [None])[0], DATASETS)
    if row is None:
        return []
    has_valid_json = is_strict_json(row["answerable_questions"]) and is_strict_json(
        row["llm_hints"]
    )
    return [row | {"json_warning": not has_valid_json}]


def columns(body):
    _, entries = parse_sections(body) or (None, None)
    rows = (
        [_load_entry(entry, COLUMNS) for entry in entries]
        if isinstance(entries, list)
        else []
    )
    rows = [{"entry_no": entry_no} | row for entry_no, row in enumerate(rows, 1) if row]
    for row in rows:
        if not is_strict_json(row["foreign_key_info"]):
            row["foreign_key_info"] = "{}"
    return rows


def expected_load_report(body):
    sections = parse_sections(body)
    has_dataset = bool(datasets(body))
    n_created = len(columns(body))
    has_column_list = sections is not None and isinstance(sections[1], list)
    n_failed = len(sections[1]) - n_created if has_column_list else 0
    column_status = (
        "partial_success" if n_failed else "success" if has_column_list else "failed"
    )
    return {
        "ingestion_status": "success" if sections else "failed",
        "dataset_status": sections and ("success" if has_dataset else "failed"),
        "column_status": sections and column_status,
        "columns_created": n_created,
        "columns_failed": n_failed,
        "total_objects_created": n_created + has_dataset,
    }


def expected_technical_checks(body):
    dataset, entries = parse_sections(body) or (None, None)
    checks = dict.fromkeys(["required_fields", "json_fields", "sample_values_format"])
    if not isinstance(dataset, dict) or not isinstance(entries, list):
        return {"yaml_syntax": "INVALID"} | checks | {"validation_status": "REJECTED"}
    entries = [entry if isinstance(entry, dict) else {} for entry in entries]
    required_values = [dataset.get(field.key) for field in DATASETS.fields]
    required_values += [
        entry.get(field.key) for entry in entries for field in COLUMNS.fields[:8]
    ]
    is_complete = entries and None not in required_values
    has_valid_json = is_strict_json(
        dataset.get("answerableQuestions")
    ) and is_strict_json(dataset.get("llmHints"))
    has_valid_samples = all(
        isinstance(entry.get("sampleValues"), list | None) for entry in entries
    )
    return {
        "yaml_syntax": "VALID",
        "required_fields": "COMPLETE" if is_complete else "INCOMPLETE",
        "json_fields": "VALID" if has_valid_json else "INVALID",
        "sample_values_format": "PROPER" if has_valid_samples else "IMPROPER",
        "validation_status": (
            "APPROVED"
            if is_complete and has_valid_json and has_valid_samples
            else "REJECTED"
        ),
    }
