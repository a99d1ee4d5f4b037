"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model is trained with stochastic gradient descent on a bounded sample of the labelled documents. A
fifth of that sample is held out to calibrate the probabilities and the rejection thresholds.
Prediction uses every subword of every text and requires no shuffle.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.ragged import split_words
from lendlake.llm.tasks import (
    make_sliced_udf,
    force_repartition,
    sanitize_text,
    expand_struct,
)

UNDETERMINED = "und"
LONGEST_SUBWORD = 4
MAX_LANGUAGES = 1000

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"
_WORD_BOUNDARY = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)
_LETTERS_AT_ONCE = 2**20


class SubwordBag(NamedTuple):
    """The bag of subwords for one text: its distinct hash ``buckets`` and their ``counts``."""

    buckets: np.ndarray
    counts: np.ndarray

    def pack(self) -> bytes:
        """Delta-encode, byte-shuffle and compress the bag. Deltas and counts are small: about two bytes per bucket."""
        values = np.concatenate([np.diff(self.buckets, prepend=0), self.counts]).astype(
            "<i4"
        )
        return zlib.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> SubwordBag:
        byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
        deltas, counts = byte_planes.T.copy().view("<i4").reshape(2, -1)
        return cls(np.cumsum(deltas, dtype=np.int32), counts)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and model hyperparameters.

    At most ``sample_rows`` distinct texts are sampled, with an equal quota per language, and none is truncated.
    Very long texts reduce the row count: sampling stops for a language once its bags reach its share of
    ``sample_buckets`` entries. ``precision`` is the target fraction of accepted predictions that are correct.
    """

    sample_rows: int = 8_000
    sample_buckets: int = 12_000_000
    bucket_bits: int = 18
    dimensions: int = 16
    epochs: int = 4
    least_steps: int = 400
    batch_rows: int = 32
    learning_rate: float = 0.5
    precision: float = 0.98
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    The logits for a text of n subwords are scaled by ``sharpness * n / (n + half_length)``, since short
    texts are weak evidence. A text is rejected if its probability is below ``min_score``, or if the fraction
    of its subwords seen in training is below ``min_familiar``, as happens with an unknown script.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.5
    min_familiar: float = 0.0

    def logits(self, means: np.ndarray) -> np.ndarray:
        """Compute each text's logits from the mean of its subwords' columns in :meth:`subword_table`."""
        return means[:, :-1] if self._few_languages else means[:, :-1] @ self.weights

    def subword_table(self) -> np.ndarray:
        """Build the lookup table to average over: one column per bucket, its embedding then a seen-in-training flag.

        The output layer is linear, so it is applied before averaging when that makes the table smaller.
        """
        vectors = (
            self.embeddings @ self.weights if self._few_languages else self.embeddings
        )
        return np.vstack([vectors.T, self.familiar], dtype=np.float32)

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return calibrated per-language probabilities, given each text's logits and subword count."""
        return _softmax(
            logits
            * (self.sharpness * lengths / np.maximum(lengths + self.half_length, 1))[
                :, None
            ]
        )

    @property
    def _few_languages(self) -> bool:
        return len(self.languages) <= self.embeddings.shape[1]


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model using only the ``text`` and ``lang`` columns of ``labelled_df``.

    Rows with a null ``lang`` or no letters are ignored, and duplicates count once. If no rows remain,
    the model has no languages. The result is deterministic regardless of input partitioning.
    """
    sample = sample_training_data(labelled_df, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    packed_bags = sample["bag"].to_pylist()
    is_holdout = np.zeros(len(packed_bags), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(labels == label)[4::5]] = True

    def select_split(mask: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        return [packed_bags[row] for row in np.flatnonzero(mask)], labels[mask]

    model = _fit_sgd(*select_split(~is_holdout), tuple(languages), config)
    return (
        _calibrate(model, *select_split(is_holdout), config.precision)
        if is_holdout.any()
        else model
    )


def sample_training_data(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return the ``lang``, hash (``draw``) and packed ``bag`` of each language's lowest-hashing distinct texts."""
    df = labelled_df.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    df = df.withColumn(
        "draw",
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "text"), 11) / 2.0**53,
    )
    df = df.filter(F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        df.groupBy("lang").agg(F.approx_count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    row_quota, entry_quota = (
        max(limit // max(len(lang_counts), 1), 1)
        for limit in (config.sample_rows, config.sample_buckets)
    )
    # The approximate counts only pre-filter rows to limit the shuffle; the margin is several times their error.
    fractions = (
        F.lit(value)
        for lang, n_texts in lang_counts.items()
        for value in (lang, (1.25 * row_quota + 25) / n_texts)
    )
    candidates = df.filter(
        F.col("draw")
        < F.create_map(*fractions).cast("map<string, double>")[F.col("lang")]
    ).distinct()
    return_type = "struct<entries: long, bag: binary>"
    bag_udf = make_sliced_udf(
        df.sparkSession,
        lambda texts: _build_subword_bags(texts, config.bucket_bits),
        return_type,
    )
    bags = (
        expand_struct(force_repartition(candidates, "draw"), bag_udf("text"))
        .drop("text")
        .filter("entries > 0")
    )
    prior_rows = "OVER (PARTITION BY lang ORDER BY draw ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    within_quota = f"count(*) {prior_rows} < {row_quota} AND coalesce(sum(entries) {prior_rows}, 0) < {entry_quota}"
    sample = (
        bags.selectExpr("*", f"{within_quota} AS fits")
        .filter("fits")
        .drop("fits")
        .toArrow()
    )
    return sample.sort_by([("draw", "ascending"), ("lang", "ascending")])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    Reads only ``text``, without truncation. Null texts and texts with no letters are rejected as ``und`` with
    score 0, as is every text if the model has no languages. Other texts get the most likely language even if
    rejected, with ties broken by name. All rows are kept, including duplicates; empty input gives empty
    output, and existing columns with these three names are replaced. Very long texts are processed in
    chunks, using about 20 bytes of memory per character.
    """
    # Safe to broadcast: the table's size depends on the training config, not the corpus (at most 18 MB by default).
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.subword_table())
    model_head = replace(
        model, embeddings=model.embeddings[:0], familiar=model.familiar[:0]
    )
    predict_udf = make_sliced_udf(
        docs.sparkSession,
        lambda texts: _predict(texts, model_head, broadcast_table.value),
        _PREDICTION_SCHEMA,
    )
    return expand_struct(docs, predict_udf(sanitize_text()))


def _predict(
    texts: pa.Array, model: LanguageModel, table: np.ndarray
) -> pa.StructArray:
    sums, lengths = _sum_subwords(texts, table)
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    accepted = np.zeros(len(texts), bool)
    if model.languages and len(rows := np.flatnonzero(lengths)):
        means = sums[rows] / lengths[rows, None]
        probabilities = model.probabilities(model.logits(means), lengths[rows])
        predictions[rows] = np.array(model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[rows] = probabilities.max(axis=1)
        accepted[rows] = (scores[rows] >= model.min_score) & (
            means[:, -1] >= model.min_familiar
        )
    columns = [
        pa.array(predictions, pa.string()),
        pa.array(scores),
        pa.array(~accepted),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def _sum_subwords(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sum of ``table`` over its subwords and its subword count. Distinct words are summed once."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    code_points, char_to_word = _normalize_code_points(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    word_sums = np.zeros((len(table) + 1, len(encoded.dictionary)))
    for starts, buckets in _hash_subwords(code_points, table.shape[1].bit_length() - 1):
        word_ids = char_to_word[starts]
        for total, row in zip(word_sums, [*table, None], strict=True):
            total += np.bincount(
                word_ids, None if row is None else row[buckets], len(total)
            )
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    dict_indices = encoded.indices.to_numpy()
    *sums, lengths = (
        np.bincount(text_ids, total[dict_indices], len(texts)) for total in word_sums
    )
    return np.transpose(sums), lengths


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to lower case and all others to the word boundary."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _WORD_BOUNDARY for c in characters),
        np.uint32,
    )


def _normalize_code_points(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pad ``strings`` with word boundaries and return the case-folded code points and the string index of each."""
    code_points = np.frombuffer(
        "".join(f" {string} " for string in strings).encode("utf-32-le"), "<u4"
    )
    lengths = np.fromiter(map(len, strings), np.int64) + 2
    return _case_fold_table()[code_points], np.repeat(
        np.arange(len(strings), dtype=np.int32), lengths
    )


def _hash_subwords(
    code_points: np.ndarray, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield subword start offsets and hash buckets per chunk and length. Subwords may include their word's boundaries."""
    for offset in range(0, len(code_points), _LETTERS_AT_ONCE):
        chunk = code_points[offset : offset + _LETTERS_AT_ONCE + LONGEST_SUBWORD - 1]
        is_letter, hashes = chunk != _WORD_BOUNDARY, np.zeros(len(chunk) + 1, np.uint32)
        for length in range(1, min(LONGEST_SUBWORD, len(chunk)) + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ chunk[length - 1 :]
            ) * _HASH_FACTOR
            letter_masks = [
                is_letter[pos : pos + min(len(hashes), _LETTERS_AT_ONCE)]
                for pos in range(length)
            ]
            starts = np.flatnonzero(
                np.any(letter_masks, axis=0)
                if length <= 2
                else np.all(letter_masks[1:-1], axis=0)
            )
            yield offset + starts, hashes[starts] >> (32 - bucket_bits)


def _build_subword_bags(texts: pa.Array, bucket_bits: int) -> pa.StructArray:
    bags = []
    for text in texts.to_pylist():
        buckets = np.concatenate(
            [
                buckets
                for _, buckets in _hash_subwords(
                    _normalize_code_points([text])[0], bucket_bits
                )
            ]
        )
        bag = SubwordBag(*np.unique(buckets, return_counts=True))
        bags.append({"entries": len(bag.buckets), "bag": bag.pack()})
    return pa.array(bags, pa.struct({"entries": pa.int64(), "bag": pa.binary()}))


def _fit_sgd(
    packed_bags: list[bytes],
    labels: np.ndarray,
    languages: tuple[str, ...],
    config: TrainingConfig,
) -> LanguageModel:
    """Run minibatch SGD on cross-entropy. Each step samples 8 to 128 subwords per text so the model learns short texts."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, len(languages))).astype(np.float32)
    is_seen = np.zeros(len(embeddings), bool)
    if not packed_bags:
        return LanguageModel(languages, embeddings, weights, is_seen)

    for packed in packed_bags:
        is_seen[SubwordBag.unpack(packed).buckets] = True
    n_steps = max(
        config.least_steps, config.epochs * len(packed_bags) // config.batch_rows
    )
    for step in range(n_steps):
        lr = config.learning_rate * (1 - step / n_steps)
        rows, n_subwords = (
            rng.integers(len(packed_bags), size=config.batch_rows),
            8 << step % 5,
        )
        buckets = np.array(
            [
                _drawn(
                    SubwordBag.unpack(packed_bags[row]), n_subwords, rng, replace=True
                )
                for row in rows
            ]
        )
        hidden = embeddings[buckets].mean(axis=1)
        logit_grads = _softmax(hidden @ weights)
        logit_grads[np.arange(len(rows)), labels[rows]] -= 1
        unique_buckets, inverse = np.unique(buckets.ravel(), return_inverse=True)
        subword_grads = np.repeat(
            logit_grads @ weights.T / n_subwords, n_subwords, axis=0
        )
        embeddings[unique_buckets] -= lr * np.transpose(
            [np.bincount(inverse, column) for column in subword_grads.T]
        )
        weights -= lr * hidden.T @ logit_grads / len(rows)
    return LanguageModel(languages, embeddings, weights, is_seen)


def _calibrate(
    model: LanguageModel, packed_bags: list[bytes], labels: np.ndarray, precision: float
) -> LanguageModel:
    """Fit the logit scale and rejection thresholds on held-out texts; the scale also uses short subsamples of each."""
    bags = list(map(SubwordBag.unpack, packed_bags))
    rng = np.random.default_rng(0)
    coverage = [
        np.average(model.familiar[bag.buckets], weights=bag.counts) for bag in bags
    ]
    subsamples = (
        _drawn(bag, min(length, bag.counts.sum()), rng, replace=False)
        for length in (12, 48)
        for bag in bags
    )
    augmented_bags = [
        SubwordBag(buckets, np.ones(len(buckets), int)) for buckets in subsamples
    ] + bags
    labels = np.tile(labels, 3)
    lengths = np.array([bag.counts.sum() for bag in augmented_bags])
    sums = np.array(
        [bag.counts @ model.embeddings[bag.buckets] for bag in augmented_bags]
    )
    logits = sums / lengths[:, None] @ model.weights
    # Platt's smoothed targets keep the scale finite when no text is misclassified.
    smoothing = 1 / (len(bags) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    param_grid = product(np.geomspace(1 / 8, 16, 15), (0.0, 8.0, 32.0, 128.0))
    model = min(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in param_grid
        ),
        key=lambda candidate: -np.sum(
            targets * np.log(candidate.probabilities(logits, lengths) + 1e-300)
        ),
    )
    full_texts = slice(-len(bags), None)
    probabilities = model.probabilities(logits[full_texts], lengths[full_texts])
    score_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == labels[full_texts])[score_order]
    valid_cutoffs = np.flatnonzero(
        np.cumsum(is_correct) >= precision * np.arange(1, len(is_correct) + 1)
    )
    n_accepted = valid_cutoffs[-1] + 1 if len(valid_cutoffs) else 0
    max_rejected_score = (
        probabilities[score_order[n_accepted]].max()
        if n_accepted < len(is_correct)
        else 0.0
    )
    # Label noise can make the target precision unreachable, so cap the threshold to keep accepting typical texts.
    min_score = min(max_rejected_score, np.quantile(probabilities.max(axis=1), 0.02))
    return replace(
        model,
        min_score=max(model.min_score, min_score),
        min_familiar=np.quantile(coverage, 0.02) / 2,
    )


def _drawn(
    bag: SubwordBag, size: int, rng: np.random.Generator, replace: bool
) -> np.ndarray:
    """Sample ``size`` subword occurrences uniformly from ``bag`` and return their buckets."""
    cumulative_counts = np.cumsum(bag.counts)
    return bag.buckets[
        np.searchsorted(
            cumulative_counts, rng.choice(cumulative_counts[-1], size, replace), "right"
        )
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
