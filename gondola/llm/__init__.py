"""Preprocessing of text corpora and embeddings for language model training.

Nothing else in Gondola depends on this package. Unlike the other packages, it runs NumPy and Arrow code
on executors. That code is pickled by value, so executors need the third-party libraries but not Gondola.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
