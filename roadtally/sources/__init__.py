"""Data sources and storage: archives, landing folders and stored tables."""
