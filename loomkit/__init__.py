"""loomkit: batch analytics on text and log data, written as Spark DataFrame jobs.

The package is organised by role:

* ``functions`` - column expressions (decoding, tokenizing, strict number parsing,
  byte hashing, path and URL helpers). They compose inside any ``select``.
* ``sources`` - readers that turn tables or files into DataFrames.
* ``operators`` - DataFrame-in, DataFrame-out transformations (word counts,
  traffic totals, routing, joins, graph and listing analytics, sketches).
* ``sinks`` - writers with exact file layouts and keyed stores that accept upserts.
* ``plans`` - the named jobs, each wiring sources, operators and sinks together.
* ``streaming`` - Structured Streaming versions of the jobs that run continuously.
"""

__version__ = "0.1.0"
