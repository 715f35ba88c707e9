"""jobmart: a Spark-native warehouse for job-listing feeds.

Raw deliveries flow through three layers — bronze (typed raw tables with
lineage), silver (cleansed tables) and gold (dimensions with stable surrogate
keys) — and reports run on top. Every step is a DataFrame or Spark SQL plan.
"""

__version__ = "0.1.0"
