"""Preparation of text corpora for language-model training.

Functions that run inside tasks are shipped with each job, so executors
need NumPy, pandas and PyArrow but not this package. Personal data also needs
``ahocorasick``, near duplicates ``xxhash`` and packing ``tokenizers``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
