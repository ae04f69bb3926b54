"""fareflow: flight-search and flight-offer processing on Spark.

Free-text travel requests become structured searches, landed JSON offers
become direct and one-stop tickets named with airlines and cities, and the
same jobs run over whole tables in batch or incrementally with Structured
Streaming.  Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark's own expressions.
"""

__all__ = ["schemas"]
