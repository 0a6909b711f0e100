"""Preparation of training data for language models: scoring, segmentation, sharding,
near-duplicate and exact de-duplication, transcript parsing, toxicity, secrets and packing."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
