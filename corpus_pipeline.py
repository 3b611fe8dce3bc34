"""From raw documents to a training mix, in five stages that each work on what the one before kept.

Low-quality documents go first, then exact copies, near copies and documents
that hold benchmark passages. The last stage mixes the sources to their target
weights. Every stage takes (spark, docs, tables_dir) and returns a DataFrame
with the columns of ``documents``; ``run`` writes each result to the shared
folder and reads it again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltcast.llm.decontamination import decontaminated
from voltcast.llm.exact_dedup import without_copies
from voltcast.llm.mixing import mixed_documents
from voltcast.llm.quality import good_documents
from voltcast.llm.queries import table
from voltcast.llm.simhash_dedup import without_near_duplicates
from voltcast.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on ``labels`` accepts."""
    return good_documents(docs, table(spark, tables_dir, "labels"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id."""
    return without_copies(docs, keep="largest")


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return without_near_duplicates(docs, shingle=4, distance=4)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a ``benchmark`` item."""
    return decontaminated(docs, table(spark, tables_dir, "benchmark"))


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources by weight: a row for every whole or cut text that is taken."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_each_text),
    ("SimHash near-dedup", one_of_each_near_copy),
    ("benchmark decontamination", no_benchmark_passages),
    ("source mixing", target_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
