"""Access to the invoice landing table as a batch or a stream, and folder helpers."""

from __future__ import annotations

import posixpath
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulmark.sources.tables import INVOICE_LANDING


def _fs_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def is_directory(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_path(spark, location)
    return fs.exists(path)


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries directly under ``location`` (empty when missing)."""
    fs, path = _fs_path(spark, location)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    """Text of a small file."""
    fs, path = _fs_path(spark, location)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_once(spark: SparkSession, location: str, text: str) -> bool:
    """Create a small file whole; False, and no change, when it exists.

    The text is written under another name first. Renaming is one step on file
    systems with an atomic rename, so of several writers only one succeeds.
    """
    fs, path = _fs_path(spark, location)
    draft = path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    hadoop, context = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext
    files = hadoop.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration())
    try:
        files.rename(draft, path, context._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError:
        if not fs.exists(path):
            raise
        fs.delete(draft, False)
        return False
    return True


def file_stream(spark: SparkSession, location: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows that land at ``location`` (a folder of Parquet files, or one file).

    The file source tracks processed files in the query's checkpoint, so a
    restarted query neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, location):
        return reader.parquet(location)
    folder, name = posixpath.split(location.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def landing_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed JSON documents at ``location``."""
    return file_stream(spark, location, INVOICE_LANDING, max_files_per_trigger)
