"""Operators that turn raw documents and web pages into a training corpus for language models.

Unless documented otherwise, operators read only `doc_id` and `text`, so other columns can have any name.
Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
