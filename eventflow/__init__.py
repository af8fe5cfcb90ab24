"""eventflow: Spark jobs for login/logout logs, text lines, JSON news records and ad clicks.

The package is organised by role:

* ``sources``   readers and writers (tables, CSV/text/JSON files, sockets, Kafka, sinks)
* ``functions`` column expressions (code checks, tokenizing, JSON classing, hashing draws)
* ``operators`` DataFrame -> DataFrame transforms (session folds, word counts, ...)
* ``plans``     whole jobs that read named tables from a folder and return a result
* ``streaming`` Structured Streaming versions of the jobs
"""

__all__ = ["session"]
