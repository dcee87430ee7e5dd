"""Operators that prepare text for training language models.

================  =============================================================================
``toxicity``      toxic spans and document scores from a conditional random field
``line_dedup``    exact and near-duplicate line detection with MinHash
``simhash``       near-duplicate document clustering
``fingerprints``  signatures that estimate weighted Jaccard similarity
``pii``           PII detection using patterns and contexts learned from the corpus
``mixing``        weighted source mixing, shuffling and sharding
``chat``          conversations rendered once for each participant, with loss masks
``pieces``        SentencePiece ids with their byte spans in the original text
``token_files``   token ids in Simple-8b files
``topk``          exact top-k maximum inner product search
================  =============================================================================

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
