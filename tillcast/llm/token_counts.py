"""Exact token counts using a two-tier map-side lookup.

A byte-level BPE tokenizer splits a text into *pre-tokens* and encodes each independently, so the
text's token count is the sum of their counts. Counts for frequent pre-tokens come from a broadcast
hash table. The rest are encoded on demand and stored in a bounded LRU cache on the Python worker.

Texts are split in bulk, wherever the bytes alone guarantee a pre-token boundary. A *piece* is thus
almost always one pre-token, and otherwise a few complete ones, which the tokenizer splits itself.

No shuffle is needed. To find the frequent pieces, each task builds a bounded top-k summary of its
texts, and the summaries are staged and merged level by level in a tree aggregation.
"""

import math
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, make_valid_utf8, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tillcast.llm.batches import apply_to_texts, iter_text_chunks
from tillcast.llm.expressions import text_or_empty
from tillcast.sources.scratch import StagedResult, stage

SUMMARIES_PER_MERGE = 64

_PIECE_COUNTS_SCHEMA = "piece string, uses long"

# Longer pieces are excluded from both cache tiers, which bounds their memory use.
_MAX_CACHED_PIECE_LENGTH = 48

# A pre-token never continues from one of these classes into another, or into whitespace. The
# apostrophe is the exception, because of contractions such as 's.
_CHAR_CLASSES = (string.ascii_letters, string.digits, string.punctuation)

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    tokenizer_dir: str | None = None,
    table_entries: int = 1 << 16,
    cache_entries: int = 1 << 18,
) -> DataFrame:
    """Add or replace the `n_bytes` and `n_tokens` columns, preserving every row.

    `tokenizer` names a tokenizers `.json` or sentencepiece `.model` file in `tokenizer_dir`, which
    defaults to the TOKENIZER_DIR environment variable; only the driver reads the file. Counts match
    the library's for the full text, without added special tokens, truncation or padding. Null is
    treated as empty text. A text is encoded without splitting if it contains a special token or
    the tokenizer is not a plain byte-level one. The two cache tier sizes only affect performance.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    suffix = path.suffix
    tokenizer_bytes = path.read_bytes()
    encoder = _Encoder(suffix, tokenizer_bytes)
    table = {}
    if encoder.is_byte_level:
        with frequent_pieces(documents, table_entries) as top_pieces:
            table = {
                row.piece: encoder.length(row.piece)
                for row in top_pieces.rows.collect()
            }
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"file": tokenizer_bytes, "table": table}
    )

    def get_counter() -> Callable:
        # Workers reuse their copy of a broadcast across tasks, so the cache stored in it persists.
        state = broadcast.value
        if "counter" not in state:
            state["counter"] = _TwoTierCache(
                _Encoder(suffix, state["file"]), state["table"], cache_entries
            )
        return state["counter"].counts

    return documents.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": apply_to_texts("text", get_counter, "long"),
        }
    )


def frequent_pieces(documents: DataFrame, entries: int) -> StagedResult:
    """Return the most frequent pieces across all texts, as up to `entries` (piece, uses) rows.

    `uses` is an undercount for any piece that was evicted from an intermediate summary.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = (
            _count_pieces(texts)
            for batch in batches
            for texts in iter_text_chunks(batch[0])
        )
        return _most_frequent_pieces(piece_counts, entries)

    def map_and_stage(df: DataFrame, map_func: Callable) -> StagedResult:
        return stage(
            df.mapInArrow(map_func, _PIECE_COUNTS_SCHEMA),
            "frequent-pieces",
            entries=count("*"),
        )

    summaries = map_and_stage(
        documents.select(make_valid_utf8(text_or_empty())), summarize_partition
    )
    while summaries.metrics["entries"] > entries:
        with summaries as level:
            num_tasks = math.ceil(
                level.metrics["entries"] / (entries * SUMMARIES_PER_MERGE)
            )
            summaries = map_and_stage(
                level.rows.coalesce(num_tasks),
                partial(_most_frequent_pieces, entries=entries),
            )
    return summaries


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into an ordered array of pieces and the offsets delimiting each text's pieces."""
    texts = texts.cast(pa.large_string())
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    starts_at_second, starts_at_first = _build_boundary_tables()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = starts_at_first[byte_pairs]
    # A trailing space in one text is not the leading space of the next text's first word.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= starts_at_second[byte_pairs]
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, text_offsets)


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build byte-pair lookups for whether a pre-token must start at the second and first byte."""
    starts_at_second, starts_at_first = np.zeros((2, 256, 256), bool)
    for char_class in _CHAR_CLASSES:
        other_bytes = [
            ord(character)
            for character in string.printable
            if character not in char_class
        ]
        starts_at_second[
            np.ix_(list(char_class.replace("'", "").encode()), other_bytes)
        ] = True
    starts_at_first[ord(" ")] = np.isin(
        np.arange(256), _WHITESPACE_LEAD_BYTES, invert=True
    )
    return starts_at_second.ravel(), starts_at_first.ravel()


def _count_pieces(texts: pa.Array) -> pa.RecordBatch:
    pieces, counts = _split_into_pieces(texts)[0].value_counts().flatten()
    batch = pa.record_batch({"piece": pieces.cast(pa.string()), "uses": counts})
    return batch.filter(pc.less_equal(pc.utf8_length(pieces), _MAX_CACHED_PIECE_LENGTH))


def _most_frequent_pieces(
    batches: Iterable[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    summary = []
    for batch in batches:
        by_piece = pa.Table.from_batches([*summary, batch]).group_by(
            "piece", use_threads=False
        )
        totals = by_piece.aggregate([("uses", "sum")]).rename_columns(["piece", "uses"])
        top_indices = np.argsort(-totals["uses"].to_numpy(), kind="stable")[:entries]
        summary = totals.take(top_indices).to_batches()
    yield from summary


class _Encoder:
    """Tokenizer wrapper that counts tokens and reports whether texts can be split into pieces."""

    def __init__(self, suffix: str, tokenizer_bytes: bytes):
        self.is_byte_level = False
        if suffix == ".model":
            self._encode = SentencePieceProcessor(model_proto=tokenizer_bytes).encode
            return
        tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        self.is_byte_level = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    def length(self, text: str) -> int:
        return len(self._encode(text))

    def rows_with_specials(self, texts: pa.Array) -> list[int]:
        if not self._specials:
            return []
        pattern = "|".join(map(re.escape, self._specials))
        return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


class _TwoTierCache(dict):
    """Token count lookup that checks the broadcast table, then falls back to an LRU cache."""

    def __init__(self, encoder: _Encoder, table: Mapping[str, int], cache_entries: int):
        self.update(table)
        self._encoder = encoder
        self._recent = lru_cache(cache_entries)(encoder.length)

    def __missing__(self, piece: str) -> int:
        if len(piece) > _MAX_CACHED_PIECE_LENGTH:
            return self._encoder.length(piece)
        return self._recent(piece)

    def counts(self, texts: pa.Array) -> np.ndarray:
        if not self._encoder.is_byte_level:
            return np.fromiter(map(self._encoder.length, texts.to_pylist()), np.int64)
        pieces, offsets = _split_into_pieces(texts)
        encoded = pieces.dictionary_encode()
        lengths = np.fromiter(
            map(self.__getitem__, encoded.dictionary.to_numpy(False)), np.int64
        )
        counts = np.diff(
            np.r_[0, lengths[encoded.indices.to_numpy()].cumsum()][offsets]
        )
        for row_index in self._encoder.rows_with_specials(texts):
            counts[row_index] = self._encoder.length(texts[row_index].as_py())
        return counts
