"""shelfcast: restocking decisions from sales history, as Spark DataFrame jobs.

The library turns raw order lines or a store-reported daily sales feed into
gap-free daily series per SKU, explores them (trend, weekday profile,
category summary), builds lag / rolling / calendar features, backtests a
naive baseline and per-SKU tree ensembles, and derives safety stock,
reorder point and economic order quantity per SKU.

Sub-packages:

* ``sources``   -- declared schemas, readers, writers and ingestion jobs
* ``functions`` -- Column expressions (calendar, rounding, error metrics, policy formulas)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs over a folder of tables
* ``streaming`` -- Structured Streaming upserts of the sales panel and daily unit totals
"""

__version__ = "0.1.0"
