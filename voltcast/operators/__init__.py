"""DataFrame operators: weather, forecast responses, generation, comparison, registry, quality."""
