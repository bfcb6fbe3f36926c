"""Derive generation run results, documents and progress from language model replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.functions import json_text, reply_text
from tablelore.functions.names import document_file_name, format_file_timestamp
from tablelore.operators import catalog, descriptions
from tablelore.operators.joins import lookup_join

RUN_KEY = ["run_id", "table_id"]
MAIN_STEPS = ("discovery", "description", "validation")
REPLY_ORDER = ["replied_at", "reply_id"]


def with_verdict(df: DataFrame, reply: Column) -> DataFrame:
    """Add the ``payload``, ``validation_status`` and ``validation_score`` of a validation reply."""
    payload = F.col("payload")
    return df.withColumn("payload", reply_text.extract_json_payload(reply)).withColumns(
        {
            "validation_status": reply_text.validation_status(reply, payload),
            "validation_score": reply_text.validation_score(payload),
        }
    )


def get_validation_verdicts(replies: DataFrame) -> DataFrame:
    """Return deduplicated validation replies with their verdicts."""
    validations = replies.filter("step = 'validation'").select("reply_id", "reply_text")
    return with_verdict(validations.distinct(), F.col("reply_text"))


def get_run_results(replies: DataFrame) -> DataFrame:
    """Return one row per run with its latest ``described`` and ``validated`` replies.

    Also extracts the description (``yaml_text``), its extraction method (``found_by``) and the
    verdict, which is null for a run that was never validated.
    """
    steps = {"described": "description", "validated": "validation"}
    reply = F.struct(*REPLY_ORDER, "reply_text")
    by_step = {
        name: F.when(F.col("step") == step, reply) for name, step in steps.items()
    }
    latest = replies.withColumns(by_step).groupBy(*RUN_KEY)
    latest = latest.agg(*[F.max(name).alias(name) for name in steps])
    final_reply = F.col("validated.reply_text")
    yaml_block = reply_text.extract_description_yaml(
        F.col("described.reply_text"), final_reply
    )
    status = F.when(F.isnotnull("validated"), F.col("validation_status"))
    return (
        with_verdict(latest, final_reply)
        .withColumns({"block": yaml_block, "validation_status": status})
        .select("*", "block.*")
        .drop("block")
    )


def resolve_run_outcomes(results: DataFrame, tables: DataFrame) -> DataFrame:
    """Join run results to their table drafts and determine each run's ``status``.

    ``inputs`` changes whenever a newer reply or catalog version would change the outcome.
    """
    failure_reason = (
        F.when(F.isnull("version_no"), "the table is not in the catalog")
        .when(F.isnull("described"), "the run has no description reply")
        .when(F.isnull("validated"), "the run has no validation reply")
    )
    succeeded = F.isnull("failure_reason")
    file_count = F.when(~succeeded, 0).when(F.col("yaml_text") != "", 2).otherwise(1)
    return (
        lookup_join(results, catalog.build_drafts(tables), ["table_id"])
        .withColumn("failure_reason", failure_reason)
        .withColumns(
            {
                "status": F.when(succeeded, "success").otherwise("failed"),
                "files_saved": file_count,
                "ready": succeeded & (F.col("validation_status") == "APPROVED"),
                "inputs": F.to_json(
                    F.array("version_no", "described.reply_id", "validated.reply_id")
                ),
            }
        )
    )


def _file_name(suffix: str) -> Column:
    """Build a file name from the validation timestamp, so names are stable across reruns."""
    return document_file_name(
        "database_name", "table_name", F.col("validated.replied_at"), suffix
    )


def _run_file_path(file_name: Column) -> Column:
    return F.concat(F.format_string("run-%d/table-%d/", *RUN_KEY), file_name)


def _description_file_name() -> Column:
    return F.when(F.col("files_saved") == 2, _file_name("_enhanced.yaml"))


def _validation_file_name() -> Column:
    return F.when(F.col("files_saved") > 0, _file_name("_validation.json"))


def build_run_summaries(outcomes: DataFrame) -> DataFrame:
    """Build one summary row per run. Failed runs have a failure reason and null result columns."""
    assessment = json_text.field(
        F.try_parse_json("payload"), "business_intelligence_assessment"
    )
    result_cols = [
        "full_table_name",
        "columns_count",
        "validation_status",
        "validation_score",
        "business_assessment",
    ]
    return outcomes.withColumn("business_assessment", F.to_json(assessment)).select(
        *RUN_KEY,
        "status",
        *[
            F.when(F.col("status") == "success", F.col(name)).alias(name)
            for name in result_cols
        ],
        "files_saved",
        "ready",
        "failure_reason",
        _description_file_name().alias("yaml_file"),
        _validation_file_name().alias("validation_file"),
        "inputs",
    )


def build_run_documents(outcomes: DataFrame) -> DataFrame:
    """Build each run's output files: the table draft, description and validation record."""
    fallback_result = F.to_variant_object(F.struct("validation_status"))
    validation_record = F.struct(
        "table_name",
        "database_name",
        format_file_timestamp(F.col("validated.replied_at")).alias(
            "generation_timestamp"
        ),
        F.coalesce(F.try_parse_json("payload"), fallback_result).alias(
            "validation_result"
        ),
        _description_file_name().alias("yaml_file"),
        F.lit("completed").alias("enhancement_status"),
    )
    draft = catalog.render_draft_document()
    draft_path = F.concat(F.format_string("run-%d/", "run_id"), draft["file_path"])
    files = {
        "draft": (F.when(F.isnotnull("version_no"), draft_path), draft["body"]),
        "description": (_run_file_path(_description_file_name()), F.col("yaml_text")),
        "validation": (
            _run_file_path(_validation_file_name()),
            F.to_json(
                validation_record, {"ignoreNullFields": "false", "pretty": "true"}
            ),
        ),
    }
    documents = [
        F.struct(F.lit(kind).alias("kind"), path.alias("file_path"), body.alias("body"))
        for kind, (path, body) in files.items()
    ]
    return outcomes.select(*RUN_KEY, F.inline(F.array(*documents))).filter(
        "file_path IS NOT NULL"
    )


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition runs across all cores, since parsing is expensive relative to the data size."""
    spark = documents.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Hash the key, or Spark could optimize away the repartition and coalesce the small partitions.
    return documents.repartition(
        max(shuffle_partitions, num_cores), F.xxhash64(*RUN_KEY)
    )


def screen_for_publication(outcomes: DataFrame) -> DataFrame:
    """Return each run as a parsed description file, with any rejection reason in ``objection``.

    Only the YAML of approved runs is parsed.
    """
    rejection_reason = (
        F.when(F.col("status") == "failed", "failed")
        .when(~F.col("ready"), "not_approved")
        .when(F.col("yaml_text") == "", "no_description")
    )
    files = outcomes.select(
        *RUN_KEY,
        rejection_reason.alias("objection"),
        F.col("validated.reply_id").alias("file_id"),
        _run_file_path(_description_file_name()).alias("file_path"),
        F.col("validated.replied_at").alias("modified_at"),
        F.when(rejection_reason.isNull(), F.col("yaml_text")).alias("body"),
    )
    return descriptions.parse(repartition_for_parsing(files)).withColumn(
        "objection", F.coalesce("objection", F.when(F.isnotnull("fault"), "invalid"))
    )


def with_publication_outcome(screened: DataFrame) -> DataFrame:
    """Mark each table's latest eligible run 'published' and other eligible runs 'superseded'."""
    latest_runs = (
        screened.filter("objection IS NULL")
        .groupBy("table_id")
        .agg(F.max_by("run_id", F.struct("modified_at", "file_id")).alias("winner"))
    )
    status = F.when(F.col("run_id") == F.col("winner"), "published").otherwise(
        "superseded"
    )
    return (
        lookup_join(screened, latest_runs, ["table_id"])
        .withColumn("outcome", F.coalesce("objection", status))
        .drop("objection", "winner")
    )


def compute_run_progress(replies: DataFrame) -> DataFrame:
    """Compute each run's progress and the step to resume from. Also supports streaming input."""
    step = F.col("step")
    attempts = {name: F.count_if(step == name) for name in MAIN_STEPS}
    next_step = F.coalesce(
        *[F.when(count == 0, name) for name, count in attempts.items()]
    )
    return (
        replies.select("reply_id", *RUN_KEY, "step", "replied_at")
        .dropDuplicates(["reply_id"])
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("reply_count"),
            F.min("replied_at").alias("started_at"),
            F.max("replied_at").alias("last_reply_at"),
            sum(F.greatest(count - 1, F.lit(0)) for count in attempts.values()).alias(
                "retries"
            ),
            next_step.alias("next_step"),
            next_step.isNull().alias("finished"),
        )
    )
