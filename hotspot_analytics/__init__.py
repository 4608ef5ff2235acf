"""Billing, access-control and revenue analytics for fleets of prepaid Wi-Fi hotspots.

Every job is a plain function over Spark DataFrames: message logs (handshakes, purchases,
payment callbacks, router acknowledgements, heartbeats, admin actions) are ingested into typed
rows, folded into the ``client_sessions`` / ``payments`` / ``packages`` snapshots, and read by
the dashboard, router-feed and metering jobs.  Sub-packages:

``sources``    typed scans of snapshots and logs, log ingestion with quarantines, file sinks
``functions``  column expressions shared by the jobs (phone rules, JSON typing, token hash, time)
``operators``  revenue, activity, catalog, access, table maintenance and ledger jobs
``plans``      multi-step jobs (dashboard document, router sync cycle, daily settlement, admin log)
``streaming``  Structured Streaming versions of the continuous jobs
"""

from hotspot_analytics.session import build_session, checkpoint_root, fresh_path

__all__ = ["build_session", "checkpoint_root", "fresh_path"]
