"""Helpers for accessing the cluster's shared file system through the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


@contextmanager
def scratch(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder path under ``parent`` and delete only that folder on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI, including its file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, without copying the list out of the JVM."""
    spark = scan.sparkSession
    jvm = spark.sparkContext._jvm
    array_seq_class = getattr(jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq_class.unsafeWrapArray(scan._jdf.inputFiles())
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")
