"""Read and export documents as individual files.

Jobs store documents as rows of ``file_path`` and ``body``, because millions of small files are
slow to write and list. This module converts between those rows and a folder of files.
"""

import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.sources import folders


def _relative_path(uri: Column, root_uri: str) -> Column:
    root = unquote(urlsplit(root_uri).path).rstrip("/") + "/"
    encoded_path = F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.when(
        path.startswith(root), F.substr(path, F.lit(len(root) + 1))
    ).otherwise(path)


def read_yaml_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's YAML files into the ``description_files`` schema.

    ``file_path`` is relative to the folder. ``file_id`` is a hash of that path and the content, so
    it is stable when a file is touched or the whole folder is moved. Files that are not valid UTF-8
    have a null body.
    """
    scan = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{yaml,yml}"
    )
    non_empty_files = scan.select(
        F.input_file_name().alias("uri"), "modificationTime", "content"
    )
    # Spark lists empty files but returns no rows for them, and they still need to be reported.
    empty_files = folders.list_input_files(scan).join(
        non_empty_files.select("uri"), "uri", "left_anti"
    )
    files = non_empty_files.union(
        empty_files.selectExpr("uri", "timestamp_micros(0)", "X''")
    )
    path = _relative_path(F.col("uri"), folders.qualified_uri(spark, folder))
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return files.select(
        F.xxhash64(path, "content").alias("file_id"),
        path.alias("file_path"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("modified_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def export_files(documents: DataFrame, folder: str) -> int:
    """Write each row's ``body`` to its ``file_path`` under a shared folder and return the count.

    Files are written atomically on the executors, so task retries and reruns are idempotent.
    """
    uri = folders.qualified_uri(documents.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for document in batch.to_pylist():
                target_path = posixpath.normpath(
                    posixpath.join(root, document["file_path"])
                )
                if not target_path.startswith(root.rstrip("/") + "/"):
                    raise ValueError(
                        f"{document['file_path']} lies outside the export folder"
                    )
                parent = posixpath.dirname(target_path)
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                file_system.create_dir(parent)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(document["body"].encode())
                file_system.move(temp_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = documents.select("file_path", "body").mapInArrow(
        write_batches, "files bigint"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0
