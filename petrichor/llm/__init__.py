"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns.
Every row is a document, including duplicates and rows with a null id. Null text is treated as
empty, and empty input produces empty output. Extra columns, regardless of name, are ignored by
reporting operators and passed through by operators that filter or rewrite documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
