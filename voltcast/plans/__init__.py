"""Jobs composed from the operators: ingest, model build, data tests, daily run, backfill, registry, merges."""
