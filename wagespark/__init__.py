"""Earnings analysis of household labour-force survey microdata on Spark.

The package turns raw survey modules into current records, merges them,
derives and cleans wage, schooling and experience variables, summarises
their distributions, and fits the earnings equation (log wage on schooling,
experience and its square) by least squares with HC3 robust errors, pooled
or for many groups at once, with residual diagnostics.
"""

__version__ = "0.1.0"
