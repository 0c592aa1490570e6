"""tillroll: a retail sales ELT and reporting library on Apache Spark.

The library loads a product catalogue and sales batches into a three-layer
star schema (staging, core, analytics), keeps the product dimension current
with an upsert, appends sales to a fact table without duplicates, publishes
reporting views and runs load checks. Every step is a Spark DataFrame plan, so
the same code runs on a laptop and on a cluster.

Layout:

* ``tillroll.functions``  column expressions (parsing, rounding, dates, draws)
* ``tillroll.sources``    readers and writers (tables, landed CSV text, API bodies)
* ``tillroll.operators``  joins, aggregations, windows, ordering, merge, dedupe, quality
* ``tillroll.plans``      reports, the table store, loads, views, checks, generator, pipeline
* ``tillroll.streaming``  continuously updated loads and reports
* ``tillroll.jobs``       one entry point per query, taking (spark, tables folder)
"""

__version__ = "0.1.0"
