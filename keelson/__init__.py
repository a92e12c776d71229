"""keelson: keyed-log, change-capture and metrics operators on Spark DataFrames.

Every operator is a plain function ``DataFrame -> DataFrame`` (or a writer taking a
DataFrame and a path), usable on batch and, where noted, streaming input.  Planning,
shuffles and state are left to Spark.
"""

__version__ = "0.1.0"
