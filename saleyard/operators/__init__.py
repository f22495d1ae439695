"""DataFrame operators: parsing, dedupe, aliases, geocoding, similarity, metrics, quality, model."""
