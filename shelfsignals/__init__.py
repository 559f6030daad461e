"""shelfsignals: retail catalog price and stockout analytics on Spark.

The package turns captured storefront responses and landed product records
into an observation history, keeps hot and cold price tiers in step, and
derives daily signals (stockout rates, a staples price index, cross-city
price spreads) as Spark DataFrames.

Layout:

* ``functions``  -- Column expressions (sector, zone and city rules, labels).
* ``sources``    -- table readers, tier scans and the on-disk warehouse layout.
* ``operators``  -- DataFrame -> DataFrame transformations, one per job step.
* ``plans``      -- runnable jobs taking ``(spark, root)``: they read the
  tables under ``root`` and return the job's result DataFrame.
* ``streaming``  -- the same jobs driven by Structured Streaming.
"""

__all__ = ["session"]
