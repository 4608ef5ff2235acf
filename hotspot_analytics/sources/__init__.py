"""Typed scans of snapshot tables and logs, log ingestion with quarantines, and file sinks."""
