"""Preparing text corpora for language-model training: filters, deduplication, packing and scans."""

import sys

from pyspark import cloudpickle

# The functions that Python workers run travel with each job, so executors need no copy of this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
