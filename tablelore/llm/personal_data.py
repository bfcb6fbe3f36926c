"""Find personal data: strict patterns, and loose candidates that boosted trees accept or reject.

The strict patterns miss a phone number without its country code or an address with '[at]', and
loose ones also catch order numbers, dates and amounts. So loose generators propose spans, which may
overlap, and gradient-boosted trees judge each by its format and by the words around it. Held-out
examples turn the trees' margin into a probability and set each kind's threshold. MLlib trains the
trees, which then run as one SQL expression in the scan, without a shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.functions.text import map_lookup, or_empty
from tablelore.llm.personal_formats import (
    KINDS,
    find_candidate_spans,
    find_strict_spans,
)
from tablelore.llm.rows import (
    bounded_sample,
    with_columns_computed_once,
    pack_rows,
    deterministic_uniform,
    unpack_rows,
)
from tablelore.llm.spans import as_span, sort_and_deduplicate_spans

_HELD_OUT_SHARE = 0.25


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression that maps a ``features`` array to a probability, and per-kind thresholds."""

    probability_sql: str
    thresholds: Mapping[str, float]


def _margin_sql(model: GBTClassificationModel) -> str:
    """Compile the weighted sum of the trees to SQL. Relies on MLlib printing nodes in pre-order."""

    def compile_subtree(nodes: Iterator[re.Match]) -> str:
        feature, threshold, leaf_value = next(nodes).groups()
        if leaf_value:
            return f"{leaf_value}D"
        return f"if(features[{feature}] <= {threshold}D, {compile_subtree(nodes)}, {compile_subtree(nodes)})"

    node_pattern = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
    tree_exprs = [
        compile_subtree(node_pattern.finditer(tree.toDebugString))
        for tree in model.trees
    ]
    return " + ".join(
        f"{weight}D * {expr}" for weight, expr in zip(model.treeWeights, tree_exprs)
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept from margins to log odds, by Newton's method with a weak prior."""
    inputs = np.column_stack((margins, np.ones(len(margins))))
    coefficients = np.zeros(2)
    while True:
        probabilities = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probabilities) - coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return coefficients


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance from the theoretical optimum."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        error_cost = (predictions & ~labels).sum() + miss_cost * (
            ~predictions & labels
        ).sum()
        return error_cost, abs(threshold - 1 / (1 + miss_cost))

    return min((percent / 100 for percent in range(5, 100, 5)), key=compute_cost)


def train_span_model(
    annotated: DataFrame,
    max_candidates: int = 100_000,
    trees: int = 12,
    depth: int = 5,
    miss_cost: float = 1.0,
) -> SpanModel:
    """Learn from texts whose personal data is marked: ``text``, and ``spans`` of kind, start, end.

    A candidate is right if a span of its kind covers most of it. At most ``max_candidates`` are
    used, a quarter of them to calibrate. A missed span costs ``miss_cost`` needless redactions.
    Without any candidates the model accepts nothing.
    """

    def matches_candidate(span: Column) -> Column:
        overlap = F.least("end", span["end"]) - F.greatest("start", span["start"])
        return (span["kind"] == F.col("kind")) & (
            2 * overlap > F.col("end") - F.col("start")
        )

    candidates = annotated.select(
        "text", "spans", F.inline(find_candidate_spans(or_empty("text")))
    ).select(
        "kind",
        "features",
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
        .cast("double")
        .alias("label"),
        deterministic_uniform("text", "kind", "start").alias("draw"),
        (deterministic_uniform("text") < _HELD_OUT_SHARE).alias("held_out"),
    )
    examples = bounded_sample(reread(candidates), F.col("draw"), max_candidates)
    examples = reread(examples.repartition(1).sortWithinPartitions("draw"))
    training = examples.filter("NOT held_out").withColumn(
        "features", array_to_vector("features")
    )
    if training.isEmpty():
        return SpanModel("0D", dict.fromkeys(KINDS, 1.0))
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.4, checkpointInterval=-1, seed=0
    )
    margin_sql = _margin_sql(classifier.fit(training))

    held_out = (
        examples.filter("held_out")
        .selectExpr("kind", margin_sql, "label = 1")
        .toArrow()
    )
    kinds, margins, labels = (column.to_numpy() for column in held_out.columns)
    slope, intercept = _fit_platt_scaling(margins, labels)
    probabilities = 1 / (1 + np.exp(-slope * margins - intercept))
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in KINDS
    }
    return SpanModel(
        f"1 / (1 + exp(-({slope}D * ({margin_sql}) + {intercept}D)))", thresholds
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the ``spans`` of personal data, by start and kind; ``spans.redacted`` blanks them out.

    Those of the strict patterns always count and have no ``score``. The model's have their
    probability. A null or empty text has no spans.
    """
    text = or_empty("row.text")
    packed_docs = with_columns_computed_once(
        pack_rows(docs),
        strict=find_strict_spans(text),
        proposed=find_candidate_spans(text),
    )
    scores = F.expr(
        f"transform(proposed.features, features -> {model.probability_sql})"
    )
    scored_spans = F.zip_with(
        "proposed",
        scores,
        lambda candidate, score: as_span(candidate, candidate["kind"], score),
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["score"]
        >= map_lookup(span["kind"], model.thresholds, "double"),
    )
    spans = sort_and_deduplicate_spans(F.concat("strict", accepted_spans), KINDS)
    return unpack_rows(packed_docs.withColumn("spans", spans), "spans")
