"""rowtide: change data capture on Apache Spark.

A keyed table's inserts, updates and deletes become a versioned change feed;
independent checkpointed consumers copy it into ledgers and keep derived
tables current without a full refresh; console jobs report lag, presence and
propagation.  Jobs are listed in ``rowtide.plans.JOBS``.
"""

__version__ = "0.1.0"
