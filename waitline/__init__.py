"""waitline: Spark jobs for per-store intraday queue measurements.

The library ingests landed JSON responses into date-partitioned Parquet,
recovers calendar dates from clock-only samples, plans what still needs
fetching, infers store opening dates, merges late data, compacts legacy CSV
trees, refreshes the store dimension and reconciles stored rows against their
source.  Everything is expressed with DataFrame operators so that Catalyst
plans it and the work scales with the cluster.

Layout:

* ``functions``  - Column expressions (clock text, tolerant equality, JSON).
* ``sources``    - readers and writers of the stored and landed tables.
* ``operators``  - lazy DataFrame-to-DataFrame building blocks.
* ``plans``      - jobs and reports over a folder of tables.
* ``streaming``  - incremental versions of the loads.
"""

__version__ = "0.1.0"
