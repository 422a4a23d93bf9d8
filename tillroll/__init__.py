"""tillroll: an e-commerce event analytics engine built on PySpark.

JSON shop events (purchases, searches, completed and failed orders, errors)
are parsed, routed into per-type tables, modelled as a star schema with
product history, checked for quality and summarised by composable
DataFrame functions. Batch and Structured Streaming share the same code.

Layout:
    functions/  column expressions (keys, event time, money, items)
    sources/    readers and writers (landed archive, topic, catalogs, sinks)
    operators/  table operators (routing, staging, history, dimensions,
                facts, incremental loads, quality gates)
    plans/      the named reports and jobs, each runnable over a table folder
    streaming/  the live versions of routing and the dashboard figures
"""

__version__ = "0.1.0"
