"""Text corpus preparation for language model training: extraction, filtering, deduplication, tokenization and search."""
