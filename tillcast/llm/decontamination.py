"""Benchmark contamination detection for training documents, using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). Each sliding *window* of words selects the minimum hash of its word n-grams. Adjacent
windows usually select the same hash, so a text has few *fingerprints*, yet two texts that share a
window are guaranteed to share one. Documents are joined to the benchmark on fingerprint. Each hit
is then expanded to its surrounding windows and verified word for word, so the result is exact.
Only texts with a hit are expanded, and the benchmark may be of any size.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillcast.functions.columns import with_pushdown_barrier
from tillcast.llm.expressions import ascii_lower, let, text_hash_key, text_or_empty
from tillcast.llm.lookups import LookupTable, materialize_lookup
from tillcast.sources.scratch import StagedResult, stage

# List the characters individually so that Java's regex engine tests them in a single step.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)

# A mark packs an n-gram's hash with its position in the low bits, so ties go to the leftmost one.
_POSITION_BITS = 30

_WINDOWS_PER_CHUNK = 256


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    ngram_words: int = 6,
) -> DataFrame:
    """Return `doc_id`, `n_words`, contaminated `spans` and matching `item_ids` for every row.

    `benchmark` has `item_id` and `text`. An item shorter than `window_words` is a single window.
    The spans (word offsets `start` and exclusive `end`) cover every occurrence of a benchmark
    window, and `item_ids` is sorted and deduplicated. Null and empty texts have no words and never
    match. An item with a null id produces spans but is omitted from `item_ids`. Rows are matched by
    text, even if ids are null or duplicated. Other columns are ignored. `ngram_words` only affects
    performance.
    """
    staged_marks, matches = _search_contamination(
        documents, benchmark, window_words, ngram_words
    )
    word_counts = staged_marks.rows.filter("is_first").select(
        "doc_id", "key", "n_words"
    )
    return matches.attach(word_counts, "key", "left").select(
        "doc_id",
        "n_words",
        *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    ngram_words: int = 6,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no spans, preserving all columns."""
    staged_marks, matches = _search_contamination(
        documents, benchmark, window_words, ngram_words
    )
    staged_marks.discard()
    keyed_documents = documents.select(
        struct("*").alias("row"), text_hash_key().alias("key")
    )
    return matches.attach(keyed_documents, "key", "left_anti").select("row.*")


def _search_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int, ngram_words: int
) -> tuple[StagedResult, LookupTable]:
    """Return prefiltered `_winnow_documents` rows, and `spans` and `item_ids` per matched `key`."""
    with stage(
        _build_benchmark_windows(benchmark, window_words, ngram_words), "item-windows"
    ) as windows:
        fingerprints = windows.rows.groupBy("fingerprint").agg(
            collect_set(struct("offset", "length")).alias("extents")
        )
        lengths = [
            row.length for row in windows.rows.select("length").distinct().collect()
        ]
        with (
            materialize_lookup(fingerprints, "item-fingerprints") as fingerprint_lookup,
            materialize_lookup(
                windows.rows.select("window", "item_id").distinct(), "item-ids"
            ) as item_lookup,
        ):
            marks = _winnow_documents(
                documents, sorted(lengths) or [window_words], ngram_words
            )
            marks = marks.withColumn("fingerprint", shiftright("mark", _POSITION_BITS))
            marks = fingerprint_lookup.screen(marks, "fingerprint").filter(
                "is_first OR may_match"
            )
            staged_marks = stage(marks, "fingerprints")
            hits = fingerprint_lookup.attach(
                staged_marks.rows.filter("may_match").drop("may_match"), "fingerprint"
            )
            return staged_marks, _verify_matches(documents, hits, item_lookup)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, ngram_words: int
) -> DataFrame:
    """Return each item's windows with their `length`, `fingerprint` and selected n-gram `offset`."""
    words = col("words")
    length = least(size(words), lit(window_words))
    windows = transform(
        _window_starts(words, length), lambda start: F.slice(words, start + 1, length)
    )
    ngram_length = least(size(words), lit(ngram_words))
    marks = transform(
        _window_starts(words, ngram_length),
        lambda pos: _encode_gram_mark(
            [_hash_words(F.slice(words, pos + 1, ngram_length))], pos
        ),
    )
    return (
        benchmark.select("item_id", with_pushdown_barrier(_tokenize()).alias("words"))
        .filter(size(words) > 0)
        .select("item_id", explode(windows).alias("words"))
        .withColumn("mark", array_min(marks))
        .select(
            "item_id",
            array_join(words, " ").alias("window"),
            size(words).alias("length"),
            shiftright("mark", _POSITION_BITS).alias("fingerprint"),
            _decode_position(col("mark")).alias("offset"),
        )
    )


def _verify_matches(
    documents: DataFrame, hits: DataFrame, item_lookup: LookupTable
) -> LookupTable:
    """Expand fingerprint hits to full windows and keep those found verbatim in a benchmark item."""
    candidates = (
        hits.select("doc_id", "key", "n_words", "mark", inline("extents"))
        .withColumn("start", _decode_position(col("mark")) - col("offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("first_id"),
            collect_set(struct("start", "length")).alias("candidates"),
        )
    )

    def expand_candidates(words: Column) -> Column:
        def extract_window(candidate: Column) -> Column:
            return array_join(
                F.slice(words, candidate.start + 1, candidate.length), " "
            )

        return transform(
            "candidates",
            lambda candidate: candidate.withField("window", extract_window(candidate)),
        )

    with materialize_lookup(candidates, "suspects") as candidate_lookup:
        texts = candidate_lookup.attach(
            documents.select("doc_id", "text", text_hash_key().alias("key")), "key"
        )
        texts = texts.filter(col("doc_id").eqNullSafe(col("first_id")))
        windows = texts.select("key", inline(let(_tokenize(), expand_candidates)))
        covered_positions = sequence("start", col("start") + col("length") - 1)
        matches = (
            item_lookup.attach(windows, "window")
            .groupBy("key")
            .agg(
                sort_array(
                    array_distinct(flatten(collect_set(covered_positions)))
                ).alias("covered"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
            .select(
                "key",
                let(col("covered"), _positions_to_spans).alias("spans"),
                "item_ids",
            )
        )
        return materialize_lookup(matches, "contaminated")


def _tokenize() -> Column:
    return array_remove(split(ascii_lower(text_or_empty()), f"[{_SEPARATORS}]+"), "")


def _window_starts(values: Column, length: Column) -> Column:
    """Return the zero-based start position of every sliding window of `length` values."""
    last_start = size(values) - length
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _encode_gram_mark(word_hashes: Sequence[Column], position: Column) -> Column:
    """Pack an n-gram's hash and position. Word hashes may be one array or separate columns."""
    return shiftleft(xxhash64(*word_hashes), _POSITION_BITS).bitwiseOR(
        position.cast("long")
    )


def _winnow_documents(
    documents: DataFrame, lengths: Sequence[int], ngram_words: int
) -> DataFrame:
    """Select the minimum `mark` per window of the given lengths, skipping consecutive duplicates.

    Each document also has one `is_first` row, with or without a mark, so it is tokenized only once.
    Windows are exploded into rows because codegen hashes several times faster than array lambdas.
    Each row references a chunk of the word hashes, so row size does not grow with text length.
    """
    doc_columns = ["doc_id", "key", "n_words"]
    position = col("place")
    hashes = col("hashes")
    last_position = greatest(size(hashes), lit(1))
    chunks = transform(
        sequence(lit(1), last_position, lit(_WINDOWS_PER_CHUNK)),
        lambda chunk_start: F.slice(
            hashes, chunk_start, _WINDOWS_PER_CHUNK + max(lengths) - 1
        ),
    )
    start = col("chunk_no") * _WINDOWS_PER_CHUNK + position

    mark_columns, selected_marks = {}, []
    for length in lengths:
        ngram_length = min(ngram_words, length)
        offsets_by_name = {
            f"mark_{ngram_length}_{offset + 1}": offset
            for offset in range(-1, length - ngram_length + 1)
        }
        for name, offset in offsets_by_name.items():
            mark_columns[name] = _encode_gram_mark(
                [col(f"word_{offset + 1 + n}") for n in range(ngram_length)],
                start + offset,
            )
        outgoing, *shared, incoming = offsets_by_name
        current_min = least(incoming, incoming, *shared)
        previous_min = least(outgoing, outgoing, *shared)
        is_new = (position == 0) | (current_min != previous_min)
        selected_marks.append(
            when((start + length <= col("n_words")) & is_new, current_min)
        )

    word_columns = {
        f"word_{n}": get("chunk", position + (n - 1)) for n in range(max(lengths) + 1)
    }
    is_first = (coalesce(start, lit(0)) == 0) & (col("length_no") == 0)
    return (
        documents.select(
            "doc_id",
            text_hash_key().alias("key"),
            _hash_words(_tokenize()).alias("hashes"),
        )
        .withColumn("n_words", size(hashes).cast("long"))
        .select(*doc_columns, posexplode_outer(chunks).alias("chunk_no", "chunk"))
        .select("*", posexplode_outer("chunk").alias("place", "word"))
        .withColumns(word_columns)
        .withColumns(mark_columns)
        .select(
            "*", posexplode_outer(array(*selected_marks)).alias("length_no", "mark")
        )
        .select(*doc_columns, is_first.alias("is_first"), "mark")
        .filter("is_first OR mark IS NOT NULL")
    )


def _decode_position(mark: Column) -> Column:
    return mark.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
