"""Column functions: JSON kinds over VARIANT, CSV splitting, strict numbers, UTC buckets, schema documents."""
