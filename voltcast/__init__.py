"""voltcast: wind and solar forecast-versus-outcome analytics on Spark.

The package turns power-unit registry exports into located units and a
capacity grid, lands weather forecasts and actual generation in an
append-only partitioned Parquet store, computes capacity-weighted national
weather per forecast vintage, lines every vintage up with the newest
reported generation, and checks the results for completeness, uniqueness and
freshness.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and keeps the work inside whole-stage code generation.

Layout:

- ``functions``: scalar column expressions (time, text, grid snapping).
- ``sources``: readers and writers (landing store, grid files, registry XML).
- ``operators``: weather, generation, comparison, registry, quality and
  analytics operators.
- ``plans``: end-to-end jobs composed from the operators.
- ``streaming``: Structured Streaming versions of the incremental models.
- ``queries``: one function per named report, taking ``(spark, tables_dir)``.
"""

__all__ = ["schemas"]
