"""Prepare text corpora for language model training: filtering, deduplication, scoring and token output.

Operators take a DataFrame with ``doc_id`` and ``text``. They read no other columns unless documented,
so additional columns may have any names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
