"""Each corpus operator applied to a folder of tables, with the settings used in production.

Every function takes (spark, tables_dir) and reads the whole tables that it names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm import bpe, decontamination, exact_dedup, mixing, personal_data, phrase_dedup, quality, signature_search, simhash_dedup, suffix_dedup, token_alignment, url_filter

#: Hosts and paths to allow or block; the longest fitting rule wins.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that fits each page's URL and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that an earlier one has."""
    return phrase_dedup.repeated_passages(table(spark, tables_dir, "documents")).drop("kept_text")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical text; the largest doc_id of each stays."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"), keep="largest")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes or more that occur anywhere else."""
    return suffix_dedup.repeated_strings(table(spark, tables_dir, "documents")).drop("kept")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where emails, IP addresses, card and phone numbers stand in each document."""
    return personal_data.personal_data(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, and whether it is kept."""
    return quality.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints of four-word shingles at most 4 bits apart."""
    return simhash_dedup.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, distance=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from each document."""
    return mixing.mix_sources(table(spark, tables_dir, "documents")).drop("pieces", "text_hash")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return signature_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), top=10)


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    tokens = bpe.decoded(bpe.encoded(table(spark, tables_dir, "documents"), path), path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, with a digest of their groups."""
    docs = table(spark, tables_dir, "documents")
    links = token_alignment.aligned(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), keep=_sha256)
    return links.withColumnRenamed("groups", "groups_sha256")
