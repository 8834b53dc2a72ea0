"""payrisk: payment-risk analytics on Apache Spark.

Turns tables or streams of consumer payments into time-aware features, trains
and evaluates boosted-tree classifiers on heavily imbalanced labels, scores and
triages payments, profiles risk by merchant, time and customer, and raises
rule-based alerts.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, MLlib and Structured Streaming; nothing passes whole through the
Spark driver.
"""

__version__ = "0.1.0"
