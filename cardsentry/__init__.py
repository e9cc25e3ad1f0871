"""cardsentry: anomaly detection for payment-card transactions on Spark.

The library turns landed transactions and raw feed messages into typed,
validated rows and runs three detection rules over them, in batch and as
Structured Streaming queries:

* impossible travel: a user reaches a position faster than 900 km/h;
* bursts: a user makes more than three payments in one clock minute;
* repeated limit breaches: a card has three or more payments over the
  arriving payment's limit within the trailing 60 seconds.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
