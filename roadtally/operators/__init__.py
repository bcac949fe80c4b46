"""DataFrame transformations from raw records to average counts, plus shared analysis operators."""
