"""txnrisk: card-transaction fraud analytics on Spark.

Joins wide transaction and identity tables, profiles and cleans them, builds
feature vectors, trains and compares classifiers, and scores new transactions
from Parquet, CSV uploads, JSON request bodies or a stream, with input
validation and monitoring aggregates over the scoring service's logs.

Everything is expressed as DataFrame, MLlib and Structured Streaming work; the
library never creates a SparkSession.
"""

__version__ = "0.1.0"
