"""Detect credentials in text using known patterns and entropy.

Random keys have a more uniform character distribution than words. A sliding window scans every long
run of one character class and reports spans with high Shannon entropy, unless the run matches the
allow list. The scan is a single pass with no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillcast.llm.batches import apply_to_texts


class SecretPattern(NamedTuple):
    """A regex rule that reports a match if its `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule that reports a `window` of `characters` reaching `min_bits` per character."""

    kind: str
    characters: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Each threshold is just below the entropy that nearly all random windows of the class reach.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=16, min_bits=2.8),
    CharacterClass("entropy_base32", "A-Z2-7", window=16, min_bits=3.3),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, min_bits=4.0),
)

# High-entropy false positives: numbers, words and identifiers made of words, UUIDs, sequential
# characters and documentation placeholders.
ALLOW_LIST = (
    r"[0-9]+",
    r"(?:[A-Z]?[a-z]{2,}+|[_/+-]|[a-z]?+[0-9]{1,4}+(?![A-Za-z0-9]))++",
    r"[A-Z_-]+",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(?:0123456789|abcdefghij|example|placeholder).*",
)

Span = tuple[int, int]


def scan_for_secrets(
    documents: DataFrame, allow: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Add or replace the `spans` column with the result of `secret_spans`, keeping every row."""
    return documents.withColumn("spans", secret_spans("text", allow=allow))


def secret_spans(
    text: Column | str,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of `kind`, `start` and `end` (exclusive), as code point offsets in the text.

    Spans are sorted by start, then by rule order; different kinds may overlap. Null and empty
    texts have no spans. A pattern's span covers its whole match. `allow` holds regular expressions
    matched against whole runs of a character class; it never suppresses a pattern match.
    """
    allow_patterns = [re.compile(pattern) for pattern in allow]
    matchers = [_build_pattern_matcher(rule) for rule in patterns]
    matchers += [
        _build_entropy_matcher(char_class, allow_patterns)
        for char_class in char_classes
    ]
    kinds = [rule.kind for rule in (*patterns, *char_classes)]

    def scan_batch(texts: pa.Array) -> list[list[tuple]]:
        findings = [[] for _ in range(len(texts))]
        for rule_idx, (pattern, extract_spans) in enumerate(matchers):
            # Prefilter with Arrow's regex engine, which rejects most texts far faster than Python.
            candidate_idx = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
            for row, candidate in zip(
                candidate_idx.to_pylist(), texts.take(candidate_idx).to_pylist()
            ):
                for match in re.finditer(pattern, candidate, re.ASCII):
                    findings[row] += [
                        (start, rule_idx, end) for start, end in extract_spans(match)
                    ]
        return [
            [(kinds[rule_idx], start, end) for start, rule_idx, end in sorted(row)]
            for row in findings
        ]

    return apply_to_texts(
        text, lambda: scan_batch, "array<struct<kind:string,start:int,end:int>>"
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, in constant time per step."""
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts, total = Counter(), 0.0
    for end, incoming in enumerate(text, start=1):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if end >= window_size:
            yield math.log2(window_size) - total / window_size
            outgoing = text[end - window_size]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1


def _build_pattern_matcher(
    rule: SecretPattern,
) -> tuple[str, Callable[[re.Match], list[Span]]]:
    def extract_spans(match: re.Match) -> list[Span]:
        return [match.span()] if len(match[rule.group]) >= rule.min_length else []

    return rule.pattern, extract_spans


def _build_entropy_matcher(
    char_class: CharacterClass, allow_patterns: Sequence[re.Pattern]
) -> tuple[str, Callable[[re.Match], list[Span]]]:
    def extract_spans(match: re.Match) -> list[Span]:
        if any(pattern.fullmatch(match[0]) for pattern in allow_patterns):
            return []
        spans = []
        for start, entropy in enumerate(
            window_entropies(match[0], char_class.window), match.start()
        ):
            if entropy >= char_class.min_bits:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + char_class.window))
        return spans

    return f"[{char_class.characters}]{{{char_class.window},}}", extract_spans
