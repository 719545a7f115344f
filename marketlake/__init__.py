"""Daily market-price lake on Spark.

Bronze keeps every fetched daily bar, appended per run. Silver resolves
repeated and corrected observations, computes returns, moving averages and
rolling volatility, and stores each symbol's latest row. Gold ranks the
silver snapshot by a composite score and raises rule-based alerts. Every
layer also produces a one-row data-quality report.

All transformations are ``DataFrame -> DataFrame`` functions planned by
Catalyst; the modules under ``plans`` wire them into jobs that read and
write the lake.
"""

__version__ = "0.1.0"
