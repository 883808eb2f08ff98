"""Operators that turn a raw text corpus into training data for language models.

Each module contains one operator or shared utilities; :mod:`shelftide.llm.queries` applies the operators
to a directory of tables. Documents have an integer ``doc_id`` and a ``text``. Unless an operator documents
otherwise, null text is treated as empty, long texts are neither truncated nor special-cased,
duplicate rows each get their own result, empty input produces empty output, and other columns pass
through, except that an output column overwrites an input column of the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
