"""Prepare a text corpus for training language models: filter, deduplicate, score, mix and tokenize it.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD;
- a very long text is processed in full by a single task, which needs tens of times the text's size in memory;
- each input row produces one output row, even if its id is null or duplicated, and empty input produces empty output;
- other columns are never read, so their names cannot collide with output columns.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
