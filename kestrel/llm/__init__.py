"""Operators that prepare text corpora for training language models.

Each module holds one operator with a DataFrame interface of its own; :mod:`kestrel.llm.jobs`
applies them to the tables of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Ships this package's code with each task, so that executors need not have it installed.
# Models travel the same way: Spark broadcasts a task's closure if it is large.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
