"""Operators that turn raw documents and web pages into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, an operator returns one row
per input row, overwrites columns with the same name as one of its outputs, and preserves all other columns. Empty
input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
