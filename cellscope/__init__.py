"""cellscope: mobile-network analytics written as plain Spark DataFrame jobs.

Base-station load and hotspot statistics, seasonal median/MAD anomaly
scores, call-graph algorithms, as-of placement of connections on
subscriber positions, mobility and fraud patterns, and the sources and
sinks that feed them.  Every operator is a function from DataFrames to a
lazy DataFrame; Catalyst plans the work and the cluster runs it.
"""

__version__ = "0.1.0"
