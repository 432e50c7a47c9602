"""Preparation of text corpora for language-model training, as Spark jobs.

Near-duplicate removal, repeated-passage removal, toxicity scores, chat rendering, secret
scans, benchmark decontamination and tokenizer jobs over a ``documents`` table
(``doc_id``, ``text``, ...), and near-duplicate search over an ``embeddings`` table.

Every operator is a function of DataFrames. Functions that run inside Python workers are
shipped by value, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
