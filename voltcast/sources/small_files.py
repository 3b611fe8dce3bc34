"""Small text files in any store that Spark writes to, through Spark's own file system client."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple:
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def read_text(spark: SparkSession, path: str) -> str:
    files, located = _located(spark, path)
    stream = files.open(located)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_bytes(spark: SparkSession, path: str, most: int) -> bytes:
    """How a file begins."""
    files, located = _located(spark, path)
    stream = files.open(located)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(
            spark._jvm.org.apache.commons.io.input.BoundedInputStream(stream, most)
        ))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears whole; one that exists is an error."""
    files, located = _located(spark, path)
    unfinished = located.getParent().suffix(f"/.{uuid.uuid4().hex}")
    stream = files.create(unfinished, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if files.exists(located) or not files.rename(unfinished, located):
        raise FileExistsError(f"{path} was written by another job")
