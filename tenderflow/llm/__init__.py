"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. All operators treat null text as an
empty string and tolerate additional columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
