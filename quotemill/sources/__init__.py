"""Data sources and sinks: zone storage and readers for files, payloads and requests."""
