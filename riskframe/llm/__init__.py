"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame with a `text` column, plus a `doc_id` column if they compare documents.
Row-level operators add one struct column, overwriting any input column of that name, and pass all
other columns through. Operators that compare documents return one row per `doc_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
