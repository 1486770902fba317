"""Text corpus preprocessing for language-model training.

=================  ==========================================================================
``language``       identifies a text's language with a small byte-level CNN
``simhash``        clusters near-duplicates by SimHash fingerprint
``embeddings``     clusters near-duplicates by cosine similarity of their embeddings
``contamination``  detects benchmark passages, even with some words replaced
``secrets``        detects and redacts credentials, scanning each distinct text only once
``licenses``       detects licence notices
``urls``           allows or blocks pages by host and path
``sharding``       assigns documents to shards in a weighted region/rack/shard hierarchy
``packing``        packs token ids into training sequences with little padding
``token_files``    writes and reads Huffman-coded token id files
=================  ==========================================================================

``queries`` applies each of them to a stored table. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
