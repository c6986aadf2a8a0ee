"""unitledger: serial-number stock, sales reconciliation and promotion analytics on Spark.

Every public function takes and returns Spark DataFrames. Facts are reduced to
their reporting grain with built-in aggregates and joins, so the same plans run
unchanged on a laptop and on a cluster.
"""

__version__ = "0.1.0"
