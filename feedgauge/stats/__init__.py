"""Distributed statistics on Spark DataFrames.

Samples are in long format: a ``value`` column, optional grouping columns and, for two-sample tests,
a boolean ``treated`` column. A single job can therefore test any number of metrics, segments or
replicates.
"""

SIGNIFICANCE_LEVEL = 0.05
