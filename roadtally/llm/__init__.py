"""Text preprocessing for language-model training: filtering, deduplication, formatting and packing.

Each operator takes and returns DataFrames; ``jobs`` applies them to a directory of Parquet tables.
Nothing else in the library depends on this subpackage.
"""
