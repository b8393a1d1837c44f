"""farelens: flight-fare regression on Spark.

Prepare a fare table (cap, cast, split), fit a one-hot + min-max feature
encoding and a random-forest price model with Spark ML, publish rows as JSON
messages, and score stored tables or live message streams while reporting
R2, RMSE and MAE. Every pass over the data runs as a Spark job.
"""

__all__ = ["schema"]
