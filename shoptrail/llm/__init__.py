"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column; some operators also require ``source``.
Unless an operator documents otherwise:

- all input rows and columns are preserved, and output columns are appended;
- an output column overwrites an input column of the same name, and no other names are reserved;
- null text is treated as an empty string, and a null source as a distinct source;
- a word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return;
- text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the text UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
