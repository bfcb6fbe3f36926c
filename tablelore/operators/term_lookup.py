"""Match request terms to candidate filter columns and values in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelore.functions.text import unicode_words
from tablelore.operators.cells import COLUMN_KEY
from tablelore.operators.joins import lookup_join


def build_term_index(enriched_values: DataFrame) -> DataFrame:
    """Index enriched values by ``term``, with each term's column count and most frequent match."""
    phrases = F.transform("terms", lambda term: F.array_join(unicode_words(term), " "))
    hit = F.struct(
        (-F.col("frequency")).alias("rarity"), *COLUMN_KEY, "value_rank", "cell_value"
    )
    return (
        enriched_values.withColumn("term", F.explode(F.array_distinct(phrases)))
        .filter(F.length("term") > 1)
        .groupBy("term", *COLUMN_KEY)
        .agg(F.min(hit).alias("hit"))
        .groupBy("term")
        .agg(F.count("*").alias("column_count"), F.min("hit").alias("hit"))
        .selectExpr(
            "term",
            "column_count",
            "hit.table_id",
            "hit.ordinal_position",
            "hit.cell_value",
            "-hit.rarity AS frequency",
        )
    )


def find_mentioned_terms(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Find index entries that occur as contiguous phrases in each deduplicated request's text.

    An n-gram is generated only if some term has the same first word and word count, so the cost is
    linear rather than quadratic in text length. The index is scanned twice.
    """
    term = F.col("term")
    term_prefixes = index.select(
        F.substring_index(term, " ", 1).alias("word"),
        F.size(F.split(term, " ")).alias("width"),
    )
    widths_by_prefix = term_prefixes.groupBy("word").agg(
        F.collect_set("width").alias("widths")
    )
    tokenized = requests.select(
        "request_id", unicode_words("search_context").alias("words")
    )
    tokens = tokenized.select(
        "request_id", F.posexplode("words").alias("start", "word")
    )
    spans = (
        lookup_join(tokens, widths_by_prefix, ["word"], "inner")
        .groupBy("request_id")
        .agg(F.collect_list(F.struct("start", "widths")).alias("spans"))
    )
    start, width = F.col("start"), F.col("width")
    ngrams = (
        tokenized.join(spans, "request_id")
        .select("request_id", "words", F.inline("spans"))
        .withColumn("width", F.explode("widths"))
        .filter(start + width <= F.size("words"))
        .select(
            "request_id",
            F.array_join(F.slice("words", start + 1, width), " ").alias("term"),
        )
    )
    return ngrams.distinct().join(index, "term").select("request_id", *index.columns)
