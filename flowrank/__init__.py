"""flowrank — Spark-native analytics for labelled network-flow alert triage.

The library cleans and profiles flow captures, screens features, fits and scores a
boosted-tree classifier, fits an operating point, evaluates detection quality,
turns scores into a graded priority with routing records, and watches drift in
batch and in Structured Streaming.  Every operator takes DataFrames and returns
DataFrames; ranks, quantiles and curves come from exact partitioned histograms
(see :mod:`flowrank.operators.rankhist`) so results do not depend on row order or
partitioning and no step funnels row-level data through one task.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
