"""Preparing text corpora for language-model training.

Each module holds one operator and the job that applies it to an export folder's
``documents`` (or ``conversations``) table: chat formatting, benchmark
decontamination, personal data, near-duplicates, document fingerprints, quality
scores, token counts, secrets, sequence packing and language identification.
Operators take a DataFrame and return one; jobs take ``(spark, folder)``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
