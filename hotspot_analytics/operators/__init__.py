"""Batch jobs over the snapshot tables and ingested logs."""
