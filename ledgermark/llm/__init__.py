"""Text corpus preprocessing for language-model training. See README.md in this directory for a guide.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they all handle edge cases the same way:

* Null text is treated as empty, and text is never truncated.
* Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
* A null ``doc_id`` is passed through and sorts last when ids are compared.
* Other columns are never read, whatever their names. Filter operators return them unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
