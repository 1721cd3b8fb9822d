"""sevora: incident fault-severity analytics on Apache Spark.

The library reads six raw incident tables (labelled and unlabelled incidents,
plus their severity, event, resource and log rows), validates them, builds one
feature row per incident, ranks and prunes features with distributed boosted
trees, and produces cross-validated class probabilities.  Everything is written
with Spark DataFrames so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
