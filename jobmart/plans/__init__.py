"""Plans: entity pipelines, layer loads and the reports built on them."""
