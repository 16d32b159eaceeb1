"""eventlens: event-log and clickstream analytics written as Spark DataFrame jobs.

The package is organised by what a job needs:

* ``sources``   - table loading, log parsers with quarantine, sinks and replay tools
* ``functions`` - column expressions (text, time, collections, message codecs)
* ``operators`` - reusable DataFrame-to-DataFrame building blocks (joins,
  aggregates, ordered scans, windows, layout, user functions)
* ``streaming`` - Structured Streaming runners, keyed state and sinks
* ``plans``     - the analytics jobs themselves, each a function of
  ``(spark, data_dir)`` that returns a DataFrame
"""

__version__ = "0.1.0"
