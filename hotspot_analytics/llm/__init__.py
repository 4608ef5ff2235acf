"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames:

``fingerprints``  content-defined chunk fingerprints and the containment of one text in another
``quality``       quality rules whose cut-offs bound the share of good documents rejected
``pii``           personal data found by patterns and a conditional random field
``packing``       training sequences filled with lexically similar documents
``simhash``       near-duplicate groups by SimHash fingerprints
``language_model`` cross-entropy difference between a target and a background model
``licenses``      licence notices found by patience alignment with templates
``mixing``        sampling plans that give every source its tempered weight
``tool_calls``    tool calls linked to their results and written as canonical JSON
``toxicity``      toxic passages and a calibrated score for each document
``prefix_trie``   beginnings that conversations share, and what sharing them saves
``record_files``  token sequences in binary files with an index for shuffled reads
``whitening``     embeddings whitened by the covariance of their distinct vectors

``queries`` applies each of them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with each job, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
