"""Text expressions: postcodes, shard numbers, series labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltcast import schemas


def pad_postcode(text: Column | str) -> Column:
    """Left-pad with zeros to five characters; longer text is kept whole, never cut."""
    t = _c(text)
    return F.lpad(t, F.greatest(F.length(t), F.lit(5)), "0")


def strip_whitespace(text: Column | str) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def unit_postcode(text: Column | str) -> Column:
    """Postcode of a registry unit: stripped, then padded."""
    return pad_postcode(strip_whitespace(text))


def shard_number(file_name: Column | str) -> Column:
    """0 for the wind export file, n for solar shard ``EinheitenSolar_<n>.xml``, else NULL."""
    f = _c(file_name)
    solar = F.regexp_extract(f, r"^EinheitenSolar_([0-9]+)\.xml$", 1)
    return (
        F.when(f == "EinheitenWind.xml", F.lit(0))
        .when(solar != "", solar.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def series_column_of(production_type: Column | str, measure: Column | str) -> Column:
    """Column name of a provider series label, or NULL when the label is not one of the provider's.

    Matching is exact: only the provider's spellings of production types and
    measures map to a column.
    """
    mapping = F.create_map(
        *[x for (pt, m), name in zip(schemas.SERIES_LABELS, schemas.SERIES_COLUMNS)
          for x in (F.lit(f"{pt}\u0001{m}"), F.lit(name))]
    )
    key = F.concat(_c(production_type), F.lit("\u0001"), F.coalesce(_c(measure), F.lit("")))
    return F.try_element_at(mapping, key)


def root_tag(xml: Column | str) -> Column:
    """Tag of the root element of an XML fragment."""
    return F.regexp_extract(_c(xml), r"^\s*(?:<\?[^>]*\?>\s*)?<([A-Za-z_][\w.-]*)", 1)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x
