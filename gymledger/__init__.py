"""gymledger: membership, scheduling and billing analytics for fitness clubs on Spark.

Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's DataFrame API so Catalyst plans and optimizes it.  Jobs under
``gymledger.plans`` read a folder of snapshot tables and run one report or
one batch job; ``gymledger.streaming`` holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
