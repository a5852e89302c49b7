"""flowgauge: quality checks, comparisons and attack-detection benchmarks for
labelled network-flow captures, written as Spark DataFrame jobs.

A capture is one recording of device traffic (on land or under water) whose
flows are labelled as attack (DDoS) or benign.  Every operator takes and
returns DataFrames; a capture is a grouping key, never a driver-side loop,
except where an MLlib estimator has to be fitted once per capture.
"""

__version__ = "0.1.0"
