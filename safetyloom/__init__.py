"""safetyloom: drug-safety analytics on Apache Spark.

The package turns raw adverse-event reports, patients, drugs, conditions and
prescriptions into cleaned tables, safety measures, reports, disproportionality
signals, a severity model and incrementally maintained bronze/silver/gold
tables.  Every operator is a DataFrame-to-DataFrame function so that Catalyst
plans the work; ``safetyloom.plans`` holds ready-to-run jobs that take a
SparkSession and the folder holding the raw Parquet tables.
"""

AS_OF = "2026-03-15"

__all__ = ["AS_OF"]
