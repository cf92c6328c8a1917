"""Prepare a corpus of documents as training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases consistently:

- Null text is treated as empty. Texts are never truncated.
- Rows with a null ``doc_id`` cannot be identified in the output and are ignored.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Other columns are read only if an argument names them, so their names never collide.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
