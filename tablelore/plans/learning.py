"""Machine learning jobs on the store: classification, clustering and text embeddings."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.cluster import repartition_to_cores, checkpoint_to_shared_dir
from tablelore.description_format import COLLECTIONS, COLUMNS, DATASETS, Collection
from tablelore.operators import learning, runs, store_search
from tablelore.operators.clustering import cluster_embeddings
from tablelore.operators.joins import union_all
from tablelore.operators.typed_values import listed
from tablelore.plans.inputs import COLUMN_ID_FIELDS, read_warehouse
from tablelore.sources.output import TableChange, OutputFolder
from tablelore.sources.tables import Tables
from tablelore.text_index import TextIndex


def load_model(spark: SparkSession, out_dir: str) -> PipelineModel | None:
    """Load the latest classifier saved in ``out_dir``, for ``operators.learning.predict``."""
    model_id = OutputFolder(spark, out_dir).read("evaluation").first()["model"]
    return (
        None if model_id is None else PipelineModel.load(f"{out_dir}/models/{model_id}")
    )


def _train_and_predict(
    examples: DataFrame, out_dir: str | None, ranked_label: str | None = None
) -> DataFrame:
    """Train a model, save it with its test-set ``evaluation``, and score all examples."""
    folder = OutputFolder.open(examples.sparkSession, out_dir)
    examples = checkpoint_to_shared_dir(examples)
    model, model_id = learning.train(examples), None
    if model is not None:
        model_id = uuid.uuid4().hex
        model.save(f"{folder.root}/models/{model_id}")
    predictions = checkpoint_to_shared_dir(learning.predict(model, examples))
    if ranked_label is None:
        report = learning.evaluate_accuracy(predictions)
    else:
        report = learning.evaluate_ranking(predictions, ranked_label)
    report = report.withColumns(
        {
            "model": F.lit(model_id).cast("string"),
            "passes": F.lit(learning.get_iteration_count(model)),
        }
    )
    folder.commit(
        {"evaluation": TableChange(report, replaces_all=True, file_format="json")}
    )
    return predictions


def learn_semantic_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on stored descriptions and predict each stored column's semantic type."""
    stored_columns = repartition_to_cores(Tables(spark, data_dir)["stored_columns"])
    return _train_and_predict(
        learning.build_description_examples(stored_columns), out_dir
    ).selectExpr(
        "object_id",
        "data_split",
        "predicted AS predicted_type",
        "chances[predicted] AS confidence",
    )


def learn_semantic_type_from_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on cell values alone and predict each column's semantic type."""
    stored_columns = Tables(spark, data_dir)["stored_columns"]
    examples = learning.build_cell_examples(
        *read_warehouse(spark, data_dir), stored_columns
    )
    predictions = _train_and_predict(examples, out_dir)
    return predictions.selectExpr(
        *COLUMN_ID_FIELDS, "data_split", "predicted AS predicted_type"
    )


def predict_approval(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on past verdicts and predict each generated description's approval probability."""
    results = runs.get_run_results(Tables(spark, data_dir)["agent_replies"])
    examples = learning.build_approval_examples(runs.repartition_for_parsing(results))
    return _train_and_predict(examples, out_dir, ranked_label="APPROVED").select(
        *runs.RUN_KEY,
        (F.col("label") == "APPROVED").alias("approved"),
        "data_split",
        learning.label_probability("APPROVED").alias("approval_probability"),
    )


def cluster_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 50
) -> DataFrame:
    """Cluster the stored columns by embedding and write ``clusters`` with centroids and sizes."""
    stored_columns = repartition_to_cores(Tables(spark, data_dir)["stored_columns"])
    assignments, centroids = cluster_embeddings(stored_columns, "object_id", clusters)
    folder = OutputFolder.open(spark, out_dir)
    folder.commit({"clusters": TableChange(centroids, replaces_all=True)})
    return assignments


def embed_descriptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Embed every stored object's text and write each collection's vectors and embedding space."""
    source = Tables(spark, data_dir)
    folder = OutputFolder.open(spark, out_dir)
    return union_all(
        TextIndex(folder, source, collection)
        .rebuilt()
        .objects()
        .selectExpr(
            f"'{collection.name}' AS collection",
            "object_id",
            "embedding AS text_vector",
        )
        for collection in COLLECTIONS
    )


def search_by_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text: str | None = None,
    search_type: str = store_search.FULL_SEARCH,
) -> DataFrame:
    """Run a semantic search over stored columns and datasets for ``text`` or each search request.

    Requires no embedding service and never reads the store's own embeddings. Maintains a separate
    index in ``out_dir`` and backfills missing vectors first, so every stored object is searchable.
    """
    source = Tables(spark, data_dir)
    folder = OutputFolder.open(spark, out_dir)
    if text is None:
        requests = source["search_requests"]
    else:
        requests = listed(
            spark, request_id=[0], search_type=[search_type], search_context=[text]
        )
    requests = store_search.deduplicate_requests(requests)

    def prepare_search_inputs(collection: Collection) -> tuple[DataFrame, DataFrame]:
        index = TextIndex(folder, source, collection).updated()
        return index.embed(requests, F.col("search_context")), index.objects()

    return store_search.union_matches(
        store_search.column_matches(*prepare_search_inputs(COLUMNS)),
        store_search.find_dataset_matches(*prepare_search_inputs(DATASETS)),
    )
