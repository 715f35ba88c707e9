"""Training-data operators: toxicity, de-duplication, extraction, packing and formatting."""
