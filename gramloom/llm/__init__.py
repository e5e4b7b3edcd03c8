"""Prepare text corpora for language model training: filter, deduplicate, mix, pack and publish.

The text operators take DataFrames with an integer ``doc_id`` and a ``text`` column; some also need ``lang`` and
``source``. These conventions apply in addition to each operator's own documentation:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- IDs and entire rows may be null or duplicated. Every input row is treated as a separate document.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Reports drop them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
