"""Physical execution utilities: lineage truncation and skewed key splitting."""
