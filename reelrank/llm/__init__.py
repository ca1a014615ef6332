"""Text operations for training-data pipelines: cleaning, deduplication, tokenising and packing of documents."""
