"""Multi-step jobs and the per-report entry points that read a folder of tables."""
