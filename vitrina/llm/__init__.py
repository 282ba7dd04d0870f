"""Preparation of language-model training text: scoring, near-duplicates, personal data,
archives, toxicity, language, sharding, mixing and benchmark decontamination."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with their tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
