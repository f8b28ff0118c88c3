"""feedrank: turn recurring snapshot feeds into clean, ranked, documented tables.

The package is organised by layer:

* ``functions`` - column expressions for parsing dirty text safely;
* ``sources`` - readers for landed snapshot files and landed-file tables;
* ``operators`` - feed-agnostic DataFrame operators (cleaning, latest row per
  key, quality gates, skew-safe ranking, rollups, change history);
* ``sinks`` - publishing tables with declared schemas, comments and tags;
* ``plans`` - the vulnerability patch-priority application built from them;
* ``streaming`` - incremental ingest and merges over file streams.
"""

__version__ = "0.1.0"
