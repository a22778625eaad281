"""DartMinHash signatures over word shingles weighted by frequency.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each shingle defines a
region whose width is its weight and which is unbounded along the *rank* axis. The region is divided
into unit-width *strips*, and each strip into unit-height cells. A cell's hash seeds a
Poisson-distributed number of darts (random points), so darts are consistent across texts. Each dart
maps to one signature slot, which keeps the dart with the minimum rank. The probability that two
texts match in a slot equals their weighted Jaccard similarity. Filling k slots takes about k log k
darts plus one per shingle.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = np.iinfo(np.uint64).max

# The Poisson(1) CDF scaled to uint64. A cell has more than n darts if its hash exceeds element n.
_POISSON_CDF_THRESHOLDS = [
    np.uint64(2.0**64 * sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)))
    for n in range(14)
]


def hash_shingles(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Hash each text's shingles, mixing in an occurrence index so that repeats hash differently.

    The Jaccard similarity of two hash sets equals the weighted Jaccard similarity of their texts.
    Texts are lowercased and split on whitespace. A text with fewer than `shingle_words` words,
    including an empty one, yields a single shingle.
    """
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.utf8_trim_whitespace(texts)))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )

    # Zero-pad each text so that shingles don't cross text boundaries.
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    padding = shingle_words - 1
    starts = _start_offsets(lengths + padding)
    padded = np.zeros(lengths.sum() + padding * len(texts), np.uint64)
    padded[_concat_ranges(starts, lengths)] = hashes[encoded.indices.to_numpy()]
    shingles = _combine_hashes(
        np.lib.stride_tricks.sliding_window_view(padded, shingle_words)
    )

    counts = np.maximum(lengths - padding, 1)
    shingles = np.concatenate(
        [np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)]
    )
    is_first = np.r_[True, shingles[1:] != shingles[:-1]]
    is_first[_start_offsets(counts)] = True
    positions = np.arange(len(shingles), dtype=np.uint64)
    occurrence_index = positions - np.maximum.accumulate(positions * is_first)
    return _to_list_array(
        _splitmix64_finalize(_splitmix64_finalize(shingles) + occurrence_index), counts
    )


def compute_signatures(shingle_hashes: pa.ListArray, num_slots: int) -> np.ndarray:
    """Return one signature per text, with the minimum dart rank in each of its `num_slots` slots."""
    hashes = shingle_hashes.flatten().to_numpy().view(np.uint64)
    widths = shingle_hashes.value_lengths().to_numpy().astype(np.int64)
    starts = _start_offsets(widths)
    next_layer = np.zeros_like(widths)
    min_ranks = np.full((len(widths), num_slots), _EMPTY_SLOT)

    # Higher cells only contain higher ranks, so a signature is final once every slot is filled.
    pending = np.arange(len(widths))
    target_darts = math.ceil(num_slots * math.log(num_slots + 1))
    while len(pending):
        layer_counts = -(-target_darts // widths[pending])
        text_indices = np.repeat(pending, layer_counts)
        cell_layers = np.repeat(
            _concat_ranges(next_layer[pending], layer_counts), widths[text_indices]
        ).view(np.uint64)
        cell_hashes = _splitmix64_finalize(
            hashes[_concat_ranges(starts[text_indices], widths[text_indices])]
            + cell_layers * _HASH_MULTIPLIER
        )
        _update_min_ranks(
            cell_hashes,
            cell_layers << 48,
            np.repeat(text_indices * num_slots, widths[text_indices]),
            min_ranks,
        )
        next_layer[pending] += layer_counts
        pending = pending[(min_ranks[pending] == _EMPTY_SLOT).any(axis=1)]
        target_darts = num_slots
    return min_ranks


def hash_bands(signatures: np.ndarray, num_bands: int) -> pa.ListArray:
    """Hash each signature's LSH bands. A dart determines its slot, so bands never collide."""
    num_rows = len(signatures)
    hashes = _combine_hashes(
        _splitmix64_finalize(signatures).reshape(num_rows * num_bands, -1)
    )
    return _to_list_array(hashes, np.full(num_rows, num_bands))


def _update_min_ranks(
    cell_hashes: np.ndarray,
    base_ranks: np.ndarray,
    row_offsets: np.ndarray,
    min_ranks: np.ndarray,
) -> None:
    """Update `min_ranks` in place. A dart's rank is its cell's base rank plus 48 random bits."""
    for dart_number, threshold in enumerate(_POISSON_CDF_THRESHOLDS, start=1):
        active = np.flatnonzero(cell_hashes > threshold)
        if not len(active):
            return
        cell_hashes = cell_hashes[active]
        base_ranks = base_ranks[active]
        row_offsets = row_offsets[active]
        darts = _splitmix64_finalize(cell_hashes + np.uint64(dart_number))
        slots = ((darts & 0xFFFF) * min_ranks.shape[1] >> 16).view(np.int64)
        np.minimum.at(
            min_ranks.reshape(-1), row_offsets + slots, base_ranks | darts >> 16
        )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = values ^ values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def _combine_hashes(hashes: np.ndarray) -> np.ndarray:
    """Combine each row of hashes into a single order-sensitive hash."""
    result = hashes[:, 0].copy()
    for column in hashes.T[1:]:
        result *= _HASH_MULTIPLIER
        result += column
    return result


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - _start_offsets(lengths), lengths
    )


def _to_list_array(hashes: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
