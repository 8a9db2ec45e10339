"""Text corpus preprocessing for language model training.

    extraction       web page main text extraction       jaccard       near-duplicate detection
    toxicity         toxic document detection            search        exact nearest-neighbor search
    quality          rule-based filtering                mixing        source resampling to target weights
    licenses         license notice detection            sharding      stratified sharding of the mixture
    chat             conversation formatting             bpe           BPE encoding and decoding
    fill_in_middle   infilling example generation        token_files   compact binary token id files
    alignment        cross-tokenizer alignment

``queries`` applies each module to a directory of tables. Nothing else in the library depends on this package.

Operators that add columns overwrite input columns of the same name and pass all others through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
