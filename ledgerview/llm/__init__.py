"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents, web pages or
conversations; :mod:`ledgerview.llm.jobs` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks that call them,
# so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
