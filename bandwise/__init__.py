"""bandwise: sort events into numeric ranges and report on them with Spark.

The library is a set of DataFrame functions that chain with
``DataFrame.transform``.  Generic operators live in ``operators`` and
``functions``; readers and writers in ``sources``; the football match
reports built from them in ``plans``; continuous feeds in ``streaming``.
"""

__version__ = "0.1.0"
