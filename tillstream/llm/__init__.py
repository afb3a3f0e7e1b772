"""Text corpus preprocessing for language model training: filtering, deduplication and packing."""
