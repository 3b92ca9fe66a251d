"""Text-corpus operators: cleaning, deduplication, scoring, mixing and packing of documents for language-model training."""
