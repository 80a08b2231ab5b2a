"""Non-negative factorisation ``X ~ WH`` of a sparse document-term matrix, with both factors distributed.

Every link and handle is a new term, so the vocabulary grows with the corpus and ``H`` is too large to
collect or broadcast. Documents are partitioned into blocks by text size, and terms by vocabulary size.
Each block stays cached on its executor, together with its slice of a factor.
An iteration shuffles only the messages between blocks:

1. A document block receives the columns of ``H`` for the terms it contains and updates its rows of ``W``.
2. A term block incrementally sums the document blocks' partial ``W'X`` and updates its columns of ``H``.

A term needs one message entry per block regardless of its frequency, and term blocks keep no state about
document blocks. Shuffle volume is therefore linear in the document count, even if the vocabulary is too.

Blocks are large to limit replication of common terms, but a task processes only one small strip (batch)
of a block's documents at a time. A multi-strip block also stores the columns of ``H`` for its *local* terms,
which occur in no other block and are never shuffled. A document with too many terms for one strip is split
across several (see :mod:`.pieces`). Data needed only for other strips is spilled to disk (see :mod:`.spool`).

:mod:`.factorization` and :mod:`.exchange` contain the Spark logic. The other modules are per-block NumPy
routines, in which a factor has one row per topic and one column per document or term.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
