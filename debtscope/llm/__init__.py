"""Preparing text corpora for language-model training: sharding, tokenising, cleaning and
de-duplicating documents, extracting them from web pages, and scoring them."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
