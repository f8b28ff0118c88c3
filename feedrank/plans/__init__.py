"""The patch-priority application: exploited-vulnerability catalog plus daily scores.

``vulns`` holds the feed layouts, cleaning specs, quality rules and gold
schemas; ``pipeline`` wires the operators into bronze, silver and gold;
``reports``, ``history``, ``audits`` and ``runs`` build the reports on top;
``refresh`` publishes the eight tables; ``jobs`` exposes one function per job.
"""
