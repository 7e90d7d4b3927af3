"""Sales reporting on Spark for an order-entry system.

The package turns raw extracts of an order-entry database (orders, order
lines, products, customers and their dimension tables) into sixteen sales
reports, publishes them as warehouse snapshots and keyed serving tables, and
keeps keyed tables current from batch or streaming extracts.

Layout:

- ``sources``: declared schemas, Parquet and CSV readers, folder loading.
- ``functions``: column expressions (exact money, line amounts, dates).
- ``operators``: reusable relational building blocks (typed staging,
  latest-row-per-key, integrity checks, hierarchies, estimates).
- ``plans``: the reports and summaries built from those blocks.
- ``sinks``: snapshot tables, keyed upserts and the publishing job.
- ``streaming``: Structured Streaming jobs that keep keyed results current.
- ``jobs``: one entry point per job, taking a session and a folder of tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
