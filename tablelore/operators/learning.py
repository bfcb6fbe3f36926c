"""Classifiers trained on stored metadata and past validation results.

Examples are rows with a nullable ``label``, a ``data_split``, and either an array of
``tokens`` or a ``features`` vector.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelore.functions.lists import compact_array
from tablelore.functions.text import LETTERS, ascii_tokens, or_empty
from tablelore.operators.cells import COLUMN_KEY, to_store_naming, value_counts
from tablelore.operators.joins import lookup_join
from tablelore.operators.runs import RUN_KEY
from tablelore.operators.store_objects import get_latest_objects
from tablelore.vocabulary import SEMANTIC_TYPES

NUM_FEATURES = 1 << 13

# Training stops at the convergence tolerance. MLlib also needs maxIter, so set it unreachably high.
MAX_ITERATIONS = 1_000_000


def data_split(label: Column, table: Column) -> Column:
    """Assign 'train', 'test' or 'unlabelled', holding out whole tables to prevent data leakage."""
    is_held_out = F.substring(F.md5(or_empty(table.cast("string"))), 1, 1).isin(
        "0", "1", "2"
    )
    return (
        F.when(label.isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def _standard_semantic_type() -> Column:
    return F.when(F.col("semantic_type").isin(*SEMANTIC_TYPES), F.col("semantic_type"))


def _value_pattern(value: Column) -> Column:
    """Return a value's character pattern token: 'AB-1234 North' becomes 'shape:A-9999 Aa'."""
    masked = F.regexp_replace(F.regexp_replace(value, r"\p{Ll}+", "a"), r"\p{Lu}+", "A")
    return F.concat(F.lit("shape:"), F.translate(masked, "012345678", "9" * 9))


def _prefix_tokens(tokens: Column, prefix: str) -> Column:
    return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))


def build_description_examples(stored_columns: DataFrame) -> DataFrame:
    """Build one example per stored column by tokenizing its names, type, description and samples."""
    name = F.regexp_replace("column_name", "(?<=[a-z])(?=[A-Z])", " ")
    samples = compact_array("sample_values")
    tokens = F.concat(
        _prefix_tokens(
            ascii_tokens(F.concat_ws(" ", name, "business_name"), LETTERS), "name:"
        ),
        _prefix_tokens(ascii_tokens("data_type", LETTERS), "type:"),
        _prefix_tokens(ascii_tokens(F.array_join(samples, " "), LETTERS), "sample:"),
        F.transform(samples, _value_pattern),
        ascii_tokens("description", LETTERS),
    )
    return stored_columns.select(
        "object_id",
        tokens.alias("tokens"),
        _standard_semantic_type().alias("label"),
        data_split(_standard_semantic_type(), F.col("parent_table")).alias(
            "data_split"
        ),
    )


def _sparse_vector(indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector by parsing its JSON form, as SQL has no vector constructor."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(NUM_FEATURES),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def build_cell_examples(
    columns: DataFrame, rows: DataFrame, stored_columns: DataFrame
) -> DataFrame:
    """Build one example per non-empty catalog column from the patterns and tokens of all its cells.

    A feature's weight is the square root of its frequency relative to the most frequent feature.
    Features are hashed before counting, which bounds the list collected for a column of any size.
    """
    value = F.col("cell_value")
    pattern = F.col("shape")
    leading_digit = F.regexp_extract(value, "[0-9]", 0)
    terms = F.concat(
        F.array(pattern, F.concat(leading_digit, pattern)), ascii_tokens(value, LETTERS)
    )
    weights = F.transform(
        "traits.cells", lambda cell_count: F.sqrt(cell_count / F.col("most"))
    )
    features = (
        value_counts(rows)
        .filter(value != "")
        .withColumn("shape", _value_pattern(value))
        .withColumn("trait", F.explode(F.array_distinct(terms)))
        .groupBy(
            *COLUMN_KEY, F.pmod(F.hash("trait"), F.lit(NUM_FEATURES)).alias("trait")
        )
        .agg(F.sum("frequency").alias("cells"))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("trait", "cells"))).alias("traits"),
            F.max("cells").alias("most"),
        )
        .withColumn("features", _sparse_vector(F.col("traits.trait"), weights))
    )
    join_keys = ["parent_table", "column_name"]
    labels = get_latest_objects(stored_columns).select(
        *join_keys, _standard_semantic_type().alias("label")
    )
    return lookup_join(
        to_store_naming(columns).join(features, COLUMN_KEY), labels, join_keys
    ).select(
        *COLUMN_KEY,
        "column_name",
        "features",
        "label",
        data_split(F.col("label"), F.col("parent_table")).alias("data_split"),
    )


def build_approval_examples(results: DataFrame) -> DataFrame:
    """Build one example per described run, labelled with its validation status.

    Tokens are the distinct words, empty brackets and empty quotes in the reply.
    """
    status = F.col("validation_status")
    label = F.when(status.isin("APPROVED", "REJECTED"), status)
    text = F.lower(or_empty("described.reply_text"))
    tokens = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[a-z]+|\[\]|\{\}|\"\"|''"), 0)
    )
    return results.filter("described IS NOT NULL").select(
        *RUN_KEY,
        tokens.alias("tokens"),
        label.alias("label"),
        data_split(label, F.col("table_id")).alias("data_split"),
    )


def train(
    examples: DataFrame, reg_param: float = 0.1, tolerance: float = 1e-4
) -> PipelineModel | None:
    """Fit a logistic regression to convergence on the 'train' split; return None if it is empty."""
    train_df = examples.filter("data_split = 'train'")
    labels = sorted(row.label for row in train_df.select("label").distinct().collect())
    if not labels:
        return None
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    classifier = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=reg_param,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
    )
    decoder = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    stages = (
        [hasher, classifier, decoder]
        if "tokens" in examples.columns
        else [classifier, decoder]
    )
    target = F.array_position(F.lit(labels), F.col("label")) - 1
    return Pipeline(stages=stages).fit(train_df.withColumn("target", target))


def get_iteration_count(model: PipelineModel | None) -> int:
    """Return the number of training iterations of a freshly fitted model, or 0 without a model."""
    return 0 if model is None else model.stages[-2].summary.totalIterations


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and ``chances``, a map from each label to its probability."""
    passthrough_cols = examples.drop("tokens", "features").columns
    if model is None:
        return examples.selectExpr(
            *passthrough_cols,
            "string(NULL) AS predicted",
            "CAST(NULL AS map<string, double>) AS chances",
        )
    # More decimal places would only reflect floating-point summation order during training.
    probabilities = F.transform(vector_to_array("probability"), lambda p: F.round(p, 4))
    probability_map = F.map_from_arrays(
        F.lit(model.stages[-1].getLabels()), probabilities
    )
    return model.transform(examples).select(
        *passthrough_cols, "predicted", probability_map.alias("chances")
    )


def label_probability(label: str) -> Column:
    """Return the probability of ``label``: 0 if unseen in training, null without a model."""
    probability = F.coalesce(F.try_element_at("chances", F.lit(label)), F.lit(0.0))
    return F.when(F.isnotnull("chances"), probability)


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the example count and accuracy of the 'test' split."""
    return predictions.filter("data_split = 'test'").selectExpr(
        "count(*) AS test_examples", "avg(int(predicted = label)) AS accuracy"
    )


def evaluate_ranking(predictions: DataFrame, label: str) -> DataFrame:
    """Return ``evaluate_accuracy`` plus the one-vs-rest ``area_under_roc`` for ``label``."""
    scored = predictions.filter("data_split = 'test' AND chances IS NOT NULL").select(
        label_probability(label).alias("rawPrediction"),
        (F.col("label") == label).cast("int").alias("label"),
    )
    has_both_classes = scored.select("label").distinct().count() == 2
    auc = BinaryClassificationEvaluator().evaluate(scored) if has_both_classes else None
    return evaluate_accuracy(predictions).withColumn(
        "area_under_roc", F.lit(auc).cast("double")
    )
