"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Run it as ``python corpus_pipeline.py DATA_DIR OUT_DIR``. ``DATA_DIR`` must contain the
``documents`` and ``benchmark`` tables. Each stage reads the previous stage's materialized output,
so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablelore.cluster import reread
from tablelore.llm.decontamination import drop_contaminated
from tablelore.llm.jobs import NUM_SHARDS, SOURCE_WEIGHTS
from tablelore.llm.mixing import mix_sources
from tablelore.llm.near_duplicates import drop_near_duplicates
from tablelore.llm.quality_rules import drop_low_quality
from tablelore.llm.sharding import assign_shards, build_shard_tree, write_shards
from tablelore.session import build_session
from tablelore.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules keep."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and a slot to each row of the mixed corpus."""
    return assign_shards(docs, build_shard_tree(NUM_SHARDS))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training set, with the ``documents`` columns plus ``shard`` and ``slot``."""
    docs = Tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = reread(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the shards."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("out_dir", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data_dir), args.out_dir)


if __name__ == "__main__":
    main()
