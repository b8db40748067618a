"""Text corpus preprocessing for language model training.

``extraction``       extracts the main text from web pages.
``language``         detects each document's language.
``quality``          applies quality rules to documents and their source hosts.
``near_duplicates``  detects near-duplicate documents by word shingle overlap.
``repeats``          removes passages duplicated from an earlier document.
``lexical_search``   ranks documents against a set of queries, such as benchmark items.
``secret_scan``      detects and redacts credentials.
``tokens``           converts text to token ids with a pretrained tokenizer.
``byte_pairs``       implements byte-level BPE encoding and decoding from a rank file.
``packing``          packs tokenized documents into fixed-length sequences.
``token_files``      stores token ids in compressed binary files.
``sharding``         splits a corpus into shards of roughly equal size.
``manifest``         computes a corpus Merkle root and an inclusion proof for each document.
``vector_search``    runs nearest-neighbour search over embeddings.
``jobs``             runs each of these steps on the raw inputs.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
