"""scorelens: compare how well two borrower credit scores rank mortgage delinquency, on Spark.

The library reads loan deliveries and a vendor score file, joins them, validates and enriches the
result into a typed comparison table, summarizes how the scores diverge, and fits and evaluates
single-score logistic models. Every step is a DataFrame-to-DataFrame function, so Catalyst plans the
whole flow and it runs unchanged from a laptop to a cluster.
"""

__all__ = ["schemas", "session"]
