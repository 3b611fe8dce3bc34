"""Registry export files: the wind file and the solar shards, each read by as many tasks as its size asks for.

The export folder holds ``EinheitenWind.xml`` (elements ``<EinheitWind>``) and
``EinheitenSolar_<n>.xml`` shards (elements ``<EinheitSolar>``). A file is text
whose "lines" end with the closing tag of a unit, so Spark splits large files
like any other text, and each line holds one element, which is parsed like
those of a table of elements. Files are read in the encoding that they declare.
All units are united as a bag: identical elements are separate units. Other
files are left out, also those with only part of such a name.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions import shard_number
from voltcast.operators.registry import parse_registry_elements
from voltcast.sources.small_files import first_bytes

# File name pattern of each family and its row tag.
EXPORT_FILES = {"EinheitWind": "EinheitenWind.xml", "EinheitSolar": "EinheitenSolar_[0-9]*.xml"}
# Encodings told by the first bytes of a file.
BYTE_ORDER_MARKS = {b"\xff\xfe": "UTF-16LE", b"\xfe\xff": "UTF-16BE"}


def declared_encoding(start: bytes) -> str:
    """The encoding of an XML file that begins like this."""
    declared = re.match(rb"""[^<]*<\?xml[^>]*encoding=["']([A-Za-z0-9._-]+)["']""", start)
    return BYTE_ORDER_MARKS.get(start[:2]) or (declared[1].decode() if declared else "UTF-8")


def read_elements(spark: SparkSession, files: list[str], tag: str, encoding: str) -> DataFrame:
    """One row per element ``tag`` of files in one encoding: ``source_file`` and ``unit_xml``."""
    closing = f"</{tag}>"
    lines = spark.read.option("encoding", encoding).text(files, lineSep=closing)
    text = F.decode(F.col("value").cast("binary"), encoding)
    element = F.regexp_extract(text, rf"(?s)<{tag}(?=[\s>]).*", 0)
    found = lines.select(F.col("_metadata.file_name").alias("source_file"), element.alias("element")).where("element != ''")
    return found.select("source_file", F.concat("element", F.lit(closing)).alias("unit_xml"))


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """One row per unit element of the export with the raw text fields the extraction needs."""
    parts = []
    for tag, pattern in EXPORT_FILES.items():
        by_encoding = defaultdict(list)
        for file in spark.read.text(os.path.join(export_dir, pattern)).inputFiles():
            by_encoding[declared_encoding(first_bytes(spark, unquote(file), 200))].append(unquote(file))
        parts += [read_elements(spark, files, tag, encoding) for encoding, files in by_encoding.items()]
    elements = reduce(DataFrame.unionByName, parts).where(shard_number("source_file").isNotNull())
    return parse_registry_elements(elements)
