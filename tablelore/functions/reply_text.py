"""Extract documents and validation results from free-text LLM replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.description_format import DATASETS
from tablelore.functions import json_text
from tablelore.functions.text import trimmed

CODE_FENCE = "```"
YAML_FENCE = CODE_FENCE + "yaml"
DOCUMENT_MARKER = f"{DATASETS.name}:"


def _after_first(text: Column, marker: str) -> Column:
    """Return the substring after the first ``marker``, or null if it is not found."""
    return F.when(
        text.contains(marker), F.substr(text, F.instr(text, marker) + len(marker))
    )


def extract_description_yaml(
    reply: Column, final_reply: Column | None = None
) -> Column:
    """Extract the YAML from a description reply as a struct of ``found_by`` and ``yaml_text``.

    Prefer a closed code fence. Otherwise, take everything from the first section's header to the
    end of the reply. Fall back to the run's final reply, which sometimes repeats the document.
    """

    def extract_from_marker(text: Column) -> Column:
        return F.concat(F.lit(DOCUMENT_MARKER), _after_first(text, DOCUMENT_MARKER))

    def build_result(method: str, text: Column) -> Column:
        return F.struct(
            F.lit(method).alias("found_by"), trimmed(text).alias("yaml_text")
        )

    after_fence = _after_first(reply, YAML_FENCE)
    result = F.when(
        after_fence.contains(CODE_FENCE),
        build_result("fence", F.substring_index(after_fence, CODE_FENCE, 1)),
    )
    for method, text in (("marker", reply), ("final_reply", final_reply)):
        if text is not None:
            result = result.when(
                text.contains(DOCUMENT_MARKER),
                build_result(method, extract_from_marker(text)),
            )
    return result.otherwise(build_result("none", F.lit("")))


def extract_json_payload(reply: Column) -> Column:
    """Extract strict JSON from the whole reply or its outermost braces, or null if both fail."""
    span = json_text.brace_span(reply)
    return F.when(json_text.is_strict_json(reply), reply).when(
        json_text.is_strict_json(span), span
    )


def validation_status(reply: Column, payload: Column) -> Column:
    """Return the payload's validation status, defaulting to 'unknown'.

    Without a payload, return 'ERROR' for a null reply or malformed JSON, otherwise 'COMPLETED'.
    """
    reported_status = json_text.as_string(
        json_text.field(F.try_parse_json(payload), "validation_status")
    )
    return (
        F.when(payload.isNotNull(), F.coalesce(reported_status, F.lit("unknown")))
        .when(reply.isNull() | json_text.brace_span(reply).isNotNull(), "ERROR")
        .otherwise("COMPLETED")
    )


def validation_score(payload: Column) -> Column:
    """Return the payload's overall quality score, or null if it is missing or not numeric."""
    return json_text.as_number(
        json_text.field(F.try_parse_json(payload), "overall_quality_score")
    )
