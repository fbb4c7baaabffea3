"""Jobs over a folder of landed tables.

Each job is a function ``(spark, tables_dir, **params) -> DataFrame``: it reads
the tables it needs from ``tables_dir``, writes the layers its step owns under
the lake workspace (see :mod:`candela.plans.workspace`) and returns its result
lazily or as read back from what it wrote.
"""
