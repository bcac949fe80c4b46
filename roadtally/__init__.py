"""Average weekday traffic counts from five-minute road sensor records, on Spark."""
