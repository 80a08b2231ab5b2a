"""Language identification by multinomial naive Bayes over hashed character n-grams.

Feature hashing makes the model size independent of the corpus size: tasks count n-grams into one vector
per language, Spark sums the vectors, and the matrix of log-probabilities is broadcast for scoring.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.arrays import lengths_to_offsets, text_ranges, text_slices
from postlytics.sources.workspace import limit_arrow_batch_size

UNDETERMINED = "und"

# Upper bound on languages * buckets, which limits how much data is collected and broadcast.
MAX_MODEL_WEIGHTS = 2**25

_CHARACTERS_PER_BATCH = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Maps ASCII digits, punctuation and control characters to spaces, and preserves all other UTF-8 bytes.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of every length up to ``longest``, hashed into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 17

    @property
    def buckets(self) -> int:
        """The number of hash buckets (features)."""
        return 1 << self.bits

    def of(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded-size ``(rows, starts, columns)`` chunks that sum to the texts' sparse count matrix.

        Text ``rows[i]`` has one n-gram in each bucket of ``columns[starts[i] : starts[i + 1]]``.
        """
        # Padding prevents an n-gram from spanning two texts.
        padding = " " * self.longest
        padded = [padding + _normalize_text(text) for text in texts]
        bounds = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), np.uint32
        )
        for start in range(0, bounds[-1], _CHARACTERS_PER_BATCH):
            stop = min(start + _CHARACTERS_PER_BATCH, bounds[-1])
            rows = np.arange(
                np.searchsorted(bounds, start, "right") - 1,
                np.searchsorted(bounds, stop),
            )
            starts = np.maximum(bounds[rows] - start, 0)
            hashes = np.zeros(stop - start, np.uint32)
            for offset in range(self.longest):
                hashes = (
                    (hashes ^ (hashes >> 15))
                    + code_points[start + offset : stop + offset]
                ) * _HASH_MULTIPLIER
                yield rows, starts, (hashes >> (32 - self.bits)).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_probabilities`` has a row per language, with 0 for buckets unseen in training."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    features: NgramFeatures


def train(
    docs: DataFrame, features: NgramFeatures = NgramFeatures(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full text of every row with a non-null ``text`` and ``lang``, including duplicates.

    If there are no such rows, the model has no languages. If the model would exceed
    ``MAX_MODEL_WEIGHTS`` weights, it uses fewer buckets than ``features`` specifies.
    """
    examples = docs.select(F.col("lang").cast("string"), "text").dropna()
    doc_counts = dict(sorted(examples.groupBy("lang").count().collect()))
    max_bits = (MAX_MODEL_WEIGHTS // max(len(doc_counts), 1)).bit_length() - 1
    features = replace(features, bits=max(min(features.bits, max_bits), 1))
    language_ids = {
        language: language_id for language_id, language in enumerate(doc_counts)
    }

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(features.buckets, np.int64))
        for batch in text_slices(batches):
            for language in batch["lang"].unique().to_pylist():
                texts = (
                    batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
                )
                for *_, columns in features.of(texts):
                    totals[language_ids[language]] += np.bincount(
                        columns, minlength=features.buckets
                    )
        for language_id, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": language_id * features.buckets + nonzero,
                    "count": total[nonzero],
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = examples.mapInArrow(count_ngrams, "cell bigint, count bigint")
    cell_counts = partial_counts.groupBy("cell").sum("count").toArrow()
    counts = np.zeros((len(doc_counts), features.buckets))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    class_counts = np.array(list(doc_counts.values()), np.float64)
    return LanguageModel(
        tuple(doc_counts),
        np.log(class_counts / class_counts.sum()),
        log_probabilities,
        features,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and a ``score`` from 0 to 1.

    The score is that language's posterior times the fraction of n-grams seen in training, so it is
    low both for ambiguous texts and for those in an unknown script. Ties go to the first language in
    code point order. A text that is null or has no letters is ``und`` with score 0, as is every text if
    the model has no languages. Rows are scored independently. Existing ``lang_pred`` and ``score``
    columns are overwritten, and all other columns pass through.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows that :func:`with_language` assigns to one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all trained languages. Undetermined rows are always dropped. No columns are added.
    """
    allowed = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    prediction = _predict_language(docs.sparkSession, model)
    return docs.filter(
        prediction["language"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    features = model.features
    # Append an indicator row to count the n-grams seen in training.
    weights = spark.sparkContext.broadcast(
        np.vstack([model.log_probabilities, model.log_probabilities.any(0)])
    )

    @F.arrow_udf("language string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for rows in text_ranges(texts) if len(log_priors) else ():
            has_letter = pc.match_substring_regex(texts[rows], r"\pL")
            valid_indices = rows.start + pc.indices_nonzero(
                has_letter
            ).to_numpy().astype(np.intp)
            label_ids[valid_indices], scores[valid_indices] = _score_texts(
                texts.take(valid_indices).to_pylist(),
                features,
                weights.value,
                log_priors,
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels[label_ids]), pa.array(scores)], ["language", "score"]
        )

    limit_arrow_batch_size(spark)
    return predict_batch("text")


def _score_texts(
    texts: Sequence[str],
    features: NgramFeatures,
    weights: np.ndarray,
    log_priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply the sparse n-gram counts by the weights, and return each text's language index and score."""
    sums = np.zeros((len(weights), len(texts)))
    ngram_counts = np.zeros(len(texts))
    for rows, starts, columns in features.of(texts):
        ngram_counts[rows] += np.diff(starts, append=len(columns))
        for total, weight_row in zip(sums, weights, strict=True):
            total[rows] += np.add.reduceat(
                weight_row.take(columns), starts, dtype=np.float64
            )
    # Each character is counted once per n-gram length, so rescale to avoid overconfident posteriors.
    logits = sums[:-1] / features.longest + log_priors[:, None]
    posterior = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    return logits.argmax(axis=0), posterior * sums[-1] / ngram_counts


def _normalize_text(text: str) -> str:
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split()).decode()
