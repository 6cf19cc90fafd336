"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

====================  =====================================================================================
language_id           Identify a text's language by which byte-level context model compresses it best
fingerprints          Compute SimHash fingerprints and find all fingerprints within a Hamming radius
quality               Score text quality using attention over passages, trained on labelled documents
near_duplicates       Cluster near-duplicate texts by bucketing their fingerprints with a covering code
sharding              Assign rows to shards that can be extended without reshuffling the others
mixing                Sample a corpus to target weights over a hierarchy of domains, languages and sources
embedding_duplicates  Cluster vectors by cosine similarity using learned binary codes
token_counts          Count tokens, encoding only texts that are missing from a persistent cache
url_filter            Allow or block URLs by pattern rules, evaluating only a few candidate rules per URL
packing               Pack examples into sequences under limits on tokens, segments and loss tokens
====================  =====================================================================================

Each module documents how it handles edge cases. Texts are always processed in full, regardless of length. Operators
that add columns overwrite input columns with the same names and leave all other columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that Python worker code ships with each job and the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
