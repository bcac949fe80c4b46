"""Structured Streaming: bronze ingestion and tables updated incrementally from streamed readings.

Files can arrive days or weeks late and must still be processed, so no query here sets a watermark.
"""
