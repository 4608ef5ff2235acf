"""Structured Streaming jobs: the continuous forms of the session, metering, queue and revenue jobs.

Every job reads its log with the declared schema, keeps progress and state in a checkpoint
folder (so a stopped query resumes without loss or double counting) and writes each
micro-batch's result to a new folder.  :func:`hotspot_analytics.streaming.runner.run_to_end`
drives a query over everything available and returns the final result.
"""
