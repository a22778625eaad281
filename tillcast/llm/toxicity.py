"""Compression-based toxicity scoring.

Two zstandard dictionaries are trained, one for toxic and one for ordinary text. A text is split
into windows of a few words and each window is compressed with both. A window's *gain* is the number
of bytes saved by the toxic dictionary. A logistic regression, calibrated on texts held out from the
dictionaries, converts the window counts at each gain threshold into a probability.

Most of a toxic text is ordinary language, so dictionaries of each class's most frequent strings
would differ only by noise. Instead, both share a prefix of common words, which cancels out, and
each ends with the marker words of its own class. A word is also a toxic marker if its stem is one,
which pools the evidence across rare variants of an insult.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    count_if,
    exists,
    exp,
    explode,
    expr,
    inline_outer,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from tillcast.llm.batches import apply_to_texts
from tillcast.llm.expressions import let
from tillcast.sources.scratch import stage

TOXICITY_THRESHOLD = 0.3

_COMMON_BYTES, _MARKER_BYTES = 220_000, 28_000
_MAX_WORD_LENGTH = 64
_STEM_BYTES = range(5, 10)

# Number of most common and most toxic words considered as candidates for the dictionaries.
_COMMON_WORDS, _MARKER_WORDS = 30_000, 5_000

# Minimum toxic-to-ordinary frequency ratio and log-likelihood ratio for a toxic marker.
_MARKER_RATIO, _MARKER_EVIDENCE = 16, 8.0

_SHORTEST_MATCH, _FILTER_BITS = 6, 20

_NUM_FOLDS = 4
_MAX_THRESHOLD = 8

# Under the prior, a text is ordinary unless it has windows with a gain of at least three bytes.
_PRIOR = np.r_[-5.0, 0, 0, 0, np.ones(_MAX_THRESHOLD - 2), np.zeros(_MAX_THRESHOLD)]
_PRIOR_STRENGTH = 0.3

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)

# Pad each window: zstandard does not search for matches in the last 16 bytes of its input, and
# stores input uncompressed if it barely shrinks.
_WINDOW_END = b" " + bytes(40)
_FILLER = b"\1"


@dataclass(frozen=True)
class Dictionaries:
    """The class-specific dictionary suffixes, their shared prefix, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    common: bytes
    window_words: int

    def features(self, text: Column | str) -> Column:
        """Build the feature vector: intercept, log window counts, and scaled window fractions.

        Windows are counted at or above each gain threshold, starting from 0.
        """

        def build_extractor() -> Callable:
            resources = _build_match_filter(self.toxic), *map(
                self._compressor, (self.toxic, self.ordinary)
            )
            return lambda texts: [
                self._features(text, *resources) for text in texts.to_pylist()
            ]

        return apply_to_texts(text, build_extractor, "array<double>")

    def _compressor(self, class_suffix: bytes) -> Callable[[bytes], bytes]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY,
            window_log=20,
            hash_log=20,
            chain_log=19,
            search_log=6,
            min_match=_SHORTEST_MATCH,
            write_content_size=False,
        )
        content = self.common + class_suffix + _FILLER * 8
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress

    def _features(
        self,
        text: str,
        match_filter: np.ndarray,
        compress_toxic: Callable,
        compress_ordinary: Callable,
    ) -> np.ndarray:
        normalized = b" ".join([b"", *_tokenize(text), b""])
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        bounds = np.append(space_offsets[: -1 : self.window_words], space_offsets[-1])
        # Skip compressing windows with no possible match in the toxic suffix; they have no gain.
        match_offsets = np.flatnonzero(match_filter[_match_hashes(normalized)])
        end_indices = np.unique(np.searchsorted(bounds, match_offsets, side="right"))
        windows = [
            normalized[a:b] + _WINDOW_END
            for a, b in zip(bounds[end_indices - 1], bounds[end_indices])
        ]
        toxic_lengths, ordinary_lengths = (
            np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
            for compress in (compress_toxic, compress_ordinary)
        )
        gains = (ordinary_lengths - toxic_lengths).clip(0, _MAX_THRESHOLD)
        window_counts = np.bincount(gains, minlength=_MAX_THRESHOLD + 1)[::-1].cumsum()[
            ::-1
        ]
        window_counts[0] = len(bounds) - 1
        fractions = window_counts[1:] / max(window_counts[0], 1)
        return np.concatenate([[1.0], np.log1p(window_counts), 3 * np.sqrt(fractions)])


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries and their calibrated feature weights."""

    dictionaries: Dictionaries
    weights: tuple[float, ...]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text as a whole is toxic, based only on that text.

        Null, empty and wordless texts have no windows and score 0.
        """

        def predict_probability(features: Column) -> Column:
            logit = sum(
                features[index] * weight for index, weight in enumerate(self.weights)
            )
            return when(features[1] > 0, 1 / (1 + exp(-logit))).otherwise(0.0)

        return let(self.dictionaries.features(text), predict_probability)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns and duplicate rows."""
    return documents.filter(model.score() < threshold)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    window_words: int = 2,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    At most `max_examples` labelled ids are sampled by hash, so runs are reproducible. Null ids and
    labels are ignored. An id with multiple labels is toxic if any label is; if it has multiple
    texts, the lexicographic maximum is used. With no examples, the model flags nothing as toxic.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS)))
    )
    with stage(examples, "toxicity-examples") as staged:
        vocabulary = _build_vocabulary(staged.rows)
        *fold_dictionaries, final_dictionaries = (
            Dictionaries(*vocabulary.contents(fold), window_words)
            for fold in range(_NUM_FOLDS + 1)
        )
        held_out_features = [
            staged.rows.filter(col("fold") == fold).select(
                "toxic", dictionaries.features("text")
            )
            for fold, dictionaries in enumerate(fold_dictionaries)
        ]
        return ToxicityModel(
            final_dictionaries,
            _calibrate(sorted(reduce(DataFrame.union, held_out_features).collect())),
        )


def _tokenize(text: str) -> list[bytes]:
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def _match_hashes(data: bytes) -> np.ndarray:
    """Hash every byte n-gram of length `_SHORTEST_MATCH` in the data."""
    count = max(0, len(data) - _SHORTEST_MATCH + 1)
    ngrams = (
        np.ndarray(count, "<u8", data + bytes(8), strides=1) << 64 - 8 * _SHORTEST_MATCH
    )
    return (ngrams * np.uint64(0x9E3779B97F4A7C15) >> 64 - _FILTER_BITS).view(np.int64)


def _build_match_filter(content: bytes) -> np.ndarray:
    match_filter = np.zeros(1 << _FILTER_BITS, bool)
    match_filter[_match_hashes(content)] = True
    return match_filter


@dataclass(frozen=True)
class _Vocabulary:
    """`_count_word_contexts` counts for candidate words and stems, and the overall toxic share."""

    words: Sequence[Row]
    stems: Sequence[Row]
    toxic_share: float

    def contents(self, fold: int) -> tuple[bytes, bytes, bytes]:
        """Build the toxic, ordinary and common parts of `Dictionaries`, holding out `fold`.

        The class-specific parts have equal length, so match offsets cost the same to encode.
        """
        counts = {
            word: (toxic[fold], ordinary[fold]) for word, toxic, ordinary in self.words
        }
        stems = tuple(_select_toxic_markers(self.stems, fold, self.toxic_share))
        markers = _select_toxic_markers(self.words, fold, self.toxic_share)
        markers |= {word for word in counts if word.startswith(stems)}
        non_markers = [
            word
            for word, (_, ordinary) in counts.items()
            if ordinary and word not in markers
        ]

        def pack_words(words: Sequence[bytes], max_bytes: int) -> bytes:
            by_frequency = sorted(words, key=lambda word: (sum(counts[word]), word))
            return b" ".join([b"", *by_frequency, b""])[-max_bytes:]

        common = pack_words(non_markers, _COMMON_BYTES)
        toxic = pack_words([word for word in markers if counts[word][0]], _MARKER_BYTES)
        ordinary = pack_words(
            [word for word in non_markers if not counts[word][0]], len(toxic)
        )
        return (
            *(suffix.rjust(len(toxic) + 8, _FILLER) for suffix in (toxic, ordinary)),
            common,
        )


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count the contexts of each `word` in `toxic` and in `ordinary` text.

    A context is a distinct preceding word, so duplicate texts do not inflate the counts. Element
    `fold` of both arrays excludes that fold; the last element covers all examples.
    """

    def extract_bigrams(texts: pa.Array) -> list[list[tuple]]:
        return [list(pairwise([b"", *_tokenize(text)])) for text in texts.to_pylist()]

    def count_out_of_fold(in_class: Column) -> Column:
        outside_fold = [col("folds") != 1 << fold for fold in range(_NUM_FOLDS + 1)]
        return array(*[count_if(in_class & condition) for condition in outside_fold])

    bigrams = apply_to_texts(
        "text", lambda: extract_bigrams, "array<struct<before:binary, word:binary>>"
    )
    return (
        examples.select("toxic", "fold", inline_outer(bigrams))
        .filter(length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word", "toxic", F.hash("before"))
        .agg(bit_or(expr("shiftleft(1, fold)")).alias("folds"))
        .groupBy("word")
        .agg(
            count_out_of_fold(col("toxic")).alias("toxic"),
            count_out_of_fold(~col("toxic")).alias("ordinary"),
        )
    )


def _build_vocabulary(examples: DataFrame) -> _Vocabulary:
    classes = ("toxic", "ordinary")
    toxic_count, ordinary_count = (col(name)[_NUM_FOLDS] for name in classes)
    stems = array_distinct(array(*[substring("word", 1, size) for size in _STEM_BYTES]))
    stem_aggs = [
        array(*[F.sum(col(name)[fold]) for fold in range(_NUM_FOLDS + 1)]).alias(name)
        for name in classes
    ]

    def take_top(df: DataFrame, metric: Column, limit: int) -> list[Row]:
        return df.orderBy(metric.desc(), "word").take(limit)

    totals = {"toxic": F.sum(toxic_count), "ordinary": F.sum(ordinary_count)}
    with stage(_count_word_contexts(examples), "toxicity-words", **totals) as staged:
        toxic_total, ordinary_total = (
            (staged.metrics[name] or 0) + 1 for name in classes
        )
        toxic_share = toxic_total / (toxic_total + ordinary_total)
        long_words = staged.rows.filter(length("word") >= _STEM_BYTES.start)
        stem_counts = (
            long_words.withColumn("word", explode(stems))
            .groupBy("word")
            .agg(*stem_aggs)
        )
        top_stems = take_top(
            stem_counts, toxic_count / (ordinary_count + 1), _MARKER_WORDS
        )
        toxic_stems = set().union(
            *[
                _select_toxic_markers(top_stems, fold, toxic_share)
                for fold in range(_NUM_FOLDS + 1)
            ]
        )
        stem_matches = long_words.filter(
            exists(stems, lambda stem: stem.isin(list(toxic_stems)))
        )
        words = [
            *take_top(staged.rows, ordinary_count, _COMMON_WORDS),
            *take_top(staged.rows, toxic_count / (ordinary_count + 1), _MARKER_WORDS),
            *take_top(stem_matches, toxic_count, _MARKER_WORDS),
        ]
        return _Vocabulary(words, top_stems, toxic_share)


def _select_toxic_markers(
    words: Sequence[Row], fold: int, toxic_share: float
) -> set[bytes]:
    """Return the words that qualify as toxic markers, using counts that exclude `fold`."""

    def is_marker(toxic_count: int, ordinary_count: int) -> bool:
        expected = (toxic_count + ordinary_count) * toxic_share, (
            toxic_count + ordinary_count
        ) * (1 - toxic_share)
        terms = (
            n * math.log(n / mean)
            for n, mean in zip((toxic_count, ordinary_count), expected)
            if n
        )
        meets_ratio = toxic_count / toxic_share >= _MARKER_RATIO * ordinary_count / (
            1 - toxic_share
        )
        return meets_ratio and sum(terms) >= _MARKER_EVIDENCE

    return {
        word
        for word, toxic, ordinary in words
        if is_marker(toxic[fold], ordinary[fold])
    }


def _calibrate(examples: Sequence[Row]) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the prior."""
    labels = np.array([toxic for toxic, _ in examples], dtype=float)
    features = np.array([values for _, values in examples]).reshape(-1, len(_PRIOR))
    weights = _PRIOR.copy()
    for _ in range(100):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (predicted - labels) + _PRIOR_STRENGTH * (
            weights - _PRIOR
        )
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(weights)), gradient
        )
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.round(6).tolist())
