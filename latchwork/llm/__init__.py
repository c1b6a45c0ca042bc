"""Corpus preparation for language model training: crawl ingestion, classification, deduplication and mixing.

Document tables require `doc_id` and `text` columns and may have others. README.md in this folder describes each job.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
