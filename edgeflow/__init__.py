"""edgeflow: follow-graph analytics on Spark.

The package works on a directed multigraph stored as an edge table
(``src`` follows ``dst``) and offers degree statistics, two-hop paths,
directed closed-walk (triangle) counts, multi-source shortest paths,
PageRank, connected components, event-stream merging and streaming
counters.  Every operator is a function from DataFrames to DataFrames
built from Spark's own expressions, so Catalyst plans and distributes it.

Layout:

* ``sources``   - readers for the snapshot tables and raw edge files, writers.
* ``functions`` - reusable column expressions (id parsing, action cleaning).
* ``operators`` - graph and table operators.
* ``plans``     - end-to-end jobs and the named queries over a table folder.
* ``streaming`` - Structured Streaming jobs over the follow event feed.
"""

__version__ = "0.1.0"
