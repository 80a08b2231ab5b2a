"""Size thresholds at which operators switch execution strategy. None of them affects results.

They are read at call time, so an application can override them to suit its executors.
"""

# Maximum rows for broadcasting a narrow lookup table; larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000

# Broadcast threshold for a table whose rows may be wide, in bytes of Parquet.
BROADCAST_BYTES = 32_000_000

# Maximum size, in 64-bit words, of the Bloom filter that avoids shuffling unmatched rows in a join.
BLOOM_FILTER_WORDS = 2**21

# A join key with more rows than this is treated as skewed and split across multiple tasks.
ROWS_PER_KEY_SLICE = 100_000

# Skewed keys are broadcast by hash bucket, in at most this many rows.
HOT_KEY_BUCKETS = 1_000_000

# Maximum values per group to accumulate in a single window; larger groups are split into ranges.
WINDOW_ROWS = 500_000

# Maximum entries for inlining a word list in the query plan; longer lists are joined.
INLINE_WORDS = 50_000

# Block size for topic model fitting, as text bytes times topics. Documents in a block share their messages.
WORK_PER_BLOCK = 600_000_000

# Size of a strip, the part of a block that a task computes at once, in the same units (about 3 bytes each).
WORK_PER_STRIP = 25_000_000

# With more term blocks than this, topic model fitting batches its messages through relays.
PEERS_PER_BLOCK = 256

# For a document with more distinct terms than this, term pair counting is split across multiple tasks.
TERMS_PER_TILE = 256

# Number of most frequent terms whose pairs are counted locally, within their documents' partitions.
COMMON_TERMS = 1_024

# Maximum candidates shuffled by the author similarity search. Above this it falls back to tiled comparison.
MAX_CANDIDATES = 20_000_000

# A stream stops compacting a segment of appended rows once it reaches this many bytes.
SETTLED_SEGMENT_BYTES = 128_000_000
