"""Small CSV files whose line order matters, as numbered rows.

A CSV scan has no line numbers and may split a file over tasks, so each file (a
dimension of fixed size) is read whole and its lines are numbered. Each line is
then parsed by Spark's own CSV expression: fields may stand in double quotes,
which are not part of the value, and a quote within such a field is doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """One row per data line below ``path``: ``file_path``, ``line_no`` from 1, and the fields as text, by position.

    The header is left out and blank lines don't count. An empty field is NULL.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    lines = F.filter(F.split("value", r"\r\n?|\n"), lambda line: F.length(F.trim(line)) > 0)
    numbered = files.select(F.col("_metadata.file_path").alias("file_path"), F.posexplode(lines).alias("line_no", "line"))
    fields = F.from_csv("line", ", ".join(f"{c} string" for c in columns), {"quote": '"', "escape": '"'})
    return numbered.where("line_no > 0").select("file_path", F.col("line_no").cast("bigint").alias("line_no"), fields.alias("fields")).select(
        "file_path", "line_no", "fields.*"
    )
