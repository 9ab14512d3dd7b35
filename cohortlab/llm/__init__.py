"""LLM training data preparation: archive ingestion, quality filtering, deduplication, decontamination, tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated. A task holds a few megabytes of text at a
  time, or a single document if that is larger.
- Every input row is a document, even if its id is null or it duplicates another row.
- Other columns are never read. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.

The deduplicators and the models scan their input several times, so materialize it if it is expensive to compute.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
