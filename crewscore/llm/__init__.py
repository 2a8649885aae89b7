"""Operators that turn a corpus of documents into training data for language models.

They share the conventions of ``crewscore.llm.documents``. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
