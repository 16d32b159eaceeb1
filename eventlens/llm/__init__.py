"""Preparation of text and vectors for model training, as Spark jobs.

Each module holds one operator with a general interface; :mod:`eventlens.llm.jobs`
applies them to the stored tables. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so executors need no installation.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
