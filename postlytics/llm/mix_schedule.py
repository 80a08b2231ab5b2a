"""Compute per-source token targets for a data mix and assign a block to each slot of each output shard.

All randomness is derived from a seed and a position, so any task can compute any part of the schedule.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa

from postlytics.llm.arrays import lengths_to_offsets, splitmix64

# Shards are sampled in runs of this size. Runs are sampled the same way, then processed in parallel.
SHARDS_PER_RUN = 256

# Each source's draws are processed in batches of this size.
DRAWS_PER_BATCH = 2**16


def tokens_per_weight(
    total: Fraction, get_cap_totals: Callable[[float], tuple[int, Fraction]]
) -> float:
    """Return the tokens per unit of weight after redistributing any excess over the source caps.

    Given a rate, ``get_cap_totals`` returns the sum of the exceeded caps and the total weight of the uncapped
    sources. This is Newton's method on a concave, piecewise linear function, so it converges quickly.
    """
    rate = 0.0
    while True:
        capped_tokens, uncapped_weight = get_cap_totals(rate)
        if (
            not uncapped_weight
            or (next_rate := float((total - capped_tokens) / uncapped_weight)) <= rate
        ):
            return rate
        rate = next_rate


def multinomial_parts(
    quotas: np.ndarray, part_size: int, seed: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split source quotas into random parts, yielding the per-source draw offsets and counts of each.

    Each part is a multinomial sample weighted by the remaining quotas, and draws that exceed a quota are
    resampled. Individual parts are therefore random, but their totals match the quotas exactly.
    """
    rng = np.random.default_rng(seed)
    remaining = quotas.copy()
    while remaining.any():
        offsets = quotas - remaining
        pending = min(part_size, remaining.sum())
        while pending:
            counts = np.minimum(
                rng.multinomial(pending, remaining / remaining.sum()), remaining
            )
            remaining = remaining - counts
            pending = pending - counts.sum()
        yield offsets, quotas - remaining - offsets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, reapplied until the value is in range (cycle walking).
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = ((np.frexp(sizes.astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = values[pending] >> half_width
        right = values[pending] & mask
        for _ in range(6):
            key = splitmix64(key + np.uint64(1))
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = (left << half_width) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def drawn_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the source, ``block`` and ``length`` for each ``draw`` from each ``pool``.

    Each input row represents a batch of one source's draws, beginning at ``start``. Every epoch emits the
    source's full blocks in a new shuffled order, followed by its partial block.
    """
    for batch in batches:
        counts = np.minimum(
            batch["draws"].to_numpy() - batch["start"].to_numpy(), DRAWS_PER_BATCH
        )
        offsets = lengths_to_offsets(counts)
        for chunk_start in range(0, offsets[-1], DRAWS_PER_BATCH):
            indexes = np.arange(
                chunk_start, min(chunk_start + DRAWS_PER_BATCH, offsets[-1])
            )
            row_indexes = np.searchsorted(offsets, indexes, "right") - 1
            cols = {
                name: batch[name].to_numpy()[row_indexes] for name in batch.column_names
            }
            draw = cols["start"] + indexes - offsets[row_indexes]
            size = cols["source_size"]
            epoch, position = np.divmod(draw, -(-size // block_tokens))
            keys = splitmix64(
                splitmix64((cols["source_number"] << 20 | epoch).astype(np.uint64))
                + np.uint64(seed)
            )
            epoch_tokens = np.minimum(size, cols["wanted"] - epoch * size)
            yield pa.record_batch(
                {
                    "pool": cols["pool"],
                    "draw": cols["draws_before"] + draw,
                    "source_number": cols["source_number"],
                    "block": permute(position, size // block_tokens, keys),
                    "length": np.minimum(
                        epoch_tokens - position * block_tokens, block_tokens
                    ),
                }
            )


@dataclass(frozen=True)
class MixSchedule:
    """Assigns the given number of ``draws`` from each pool of ``pool_size`` sources to shard slots.

    Draws from a multi-source pool are shuffled, which is equivalent to splitting the pool's count in each
    shard among its sources by further multinomial sampling from their quotas.
    """

    draws: np.ndarray
    pool_size: int
    shard_blocks: int
    seed: int

    @property
    def runs(self) -> int:
        """The number of shard runs."""
        return -(-int(self.draws.sum()) // (SHARDS_PER_RUN * self.shard_blocks))

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slots of every shard in the given runs. ``id`` must hold consecutive run numbers."""
        for batch in batches:
            runs = enumerate(
                multinomial_parts(
                    self.draws, SHARDS_PER_RUN * self.shard_blocks, [self.seed]
                )
            )
            first_run = batch["id"][0].as_py()
            for run, (run_offsets, quotas) in islice(
                runs, first_run, first_run + len(batch)
            ):
                shards = multinomial_parts(
                    quotas, self.shard_blocks, [self.seed, 1, run]
                )
                for shard, (shard_offsets, counts) in enumerate(
                    shards, run * SHARDS_PER_RUN
                ):
                    yield self._shard(shard, run_offsets + shard_offsets, counts)

    def _shard(
        self, shard: int, draw_offsets: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        pool = np.repeat(np.arange(len(counts)), counts)
        draw = (
            draw_offsets[pool] + np.arange(len(pool)) - lengths_to_offsets(counts)[pool]
        )
        if self.pool_size > 1:
            draw = permute(
                draw,
                self.draws[pool],
                splitmix64(~pool.astype(np.uint64)) + np.uint64(self.seed),
            )
        slot = np.random.default_rng([self.seed, 2, shard]).permutation(len(pool))
        return pa.record_batch(
            {
                "shard": np.full(len(pool), shard),
                "slot": slot,
                "pool": pool,
                "draw": draw,
            }
        )
