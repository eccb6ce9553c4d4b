"""voltline: sensor and event analytics as composable PySpark DataFrame jobs.

Workloads: telemetry decoding, windowing and scoring; CAN-bus charger
diagnostics; work-log driven order tracking; word and score totals; and
tabular model training.  Every step is a function from DataFrames to a
DataFrame, so the same code serves batch and Structured Streaming where
Spark allows it.
"""

__all__ = ["session"]
