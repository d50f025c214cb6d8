"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator says
otherwise, duplicate rows are treated as separate documents, null text is treated as empty, texts
are not truncated, and an empty corpus produces an empty result. Other columns pass through, and a
result column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
