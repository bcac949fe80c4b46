"""Data quality checks that locate missing, duplicate, late and invalid records in the feed."""
