"""dimloom: load and query a dimensional warehouse of work-item state history on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions driven by small
specs.  ``sources`` reads and writes tables, ``functions`` holds column
expressions (calendar, keys, predicates), ``operators`` holds the reusable
relational building blocks (ordered scans, slowly changing dimension merges,
the timespan fact, data checks, daily state reports), ``plans`` wires them to
the work-item landing tables, and ``streaming`` loads landings incrementally.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
