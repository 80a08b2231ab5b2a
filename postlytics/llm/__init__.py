"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Both are nullable, and duplicate rows
and extra columns are allowed; each operator documents how it handles them. Empty input always produces
an empty result. :mod:`.jobs` applies the operators to the tables in an input directory.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
