"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with the columns ``doc_id`` and ``text``, or ``vec_id`` and ``embedding``.
:mod:`emberline.llm.queries` applies each of them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only NumPy and Arrow, not an installed copy of it.
# Executor-side code must therefore not reference the rest of the library, or any module object that does.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
