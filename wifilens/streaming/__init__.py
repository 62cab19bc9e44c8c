"""File-stream ingestion and live aggregations over arriving log files."""
