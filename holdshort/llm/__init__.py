"""Training corpus preparation: extraction, filtering, deduplication, mixing and tokenization."""
