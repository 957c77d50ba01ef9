"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Document operators expect the columns
``doc_id`` and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
