"""Quality rules: bands of compression ratios, by length.

Zstandard ratios of the whole text and of fixed chunks tell repetitive text
(high ratio) and incompressible text (low ratio) from prose.  Short texts
compress less, so each length has its own limits.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from marketforge.llm.text import as_columns, filter_rows, map_rows, split_words, window_hashes, with_id

SYMBOLS = b"#*$%&|<>"

#: From this many bytes on: lowest and highest ratio of acceptable text.
BANDS = ((0, 0.0, 3.0), (200, 1.1, 3.0), (800, 1.35, 3.5), (3200, 1.5, 4.5), (20000, 1.5, 6.0))


@dataclass(frozen=True)
class QualityRules:
    """Limits of the quality rules."""

    bands: tuple[tuple[int, float, float], ...] = BANDS
    chunk_bytes: int = 4096
    max_bad_chunk_share: float = 0.25
    level: int = 3
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30

    def in_band(self, size: int, ratio: float) -> bool:
        low, high = [(low, high) for start, low, high in self.bands if size >= start][-1]
        return low <= ratio <= high


def repeated_words(words: list[bytes], width: int) -> int:
    """Words that lie in a run of ``width`` words found at least twice in the text."""
    hashes = window_hashes(words, width)
    if len(hashes) < 2:
        return 0
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[inverse] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    counts = Counter(text.split(b"\n"))
    return sum(n - 1 for line, n in counts.items() if n > 1 and line.split())


def compression(text: bytes, rules: QualityRules,
                compressor: zstandard.ZstdCompressor) -> tuple[float, int, int]:
    """Ratio of the whole text, number of chunks, and chunks outside their band."""
    if not text:
        return 0.0, 0, 0
    ratio = len(text) / len(compressor.compress(text))
    if len(text) <= rules.chunk_bytes:
        return ratio, 1, int(not rules.in_band(len(text), ratio))
    chunks = [text[i:i + rules.chunk_bytes] for i in range(0, len(text), rules.chunk_bytes)]
    bad = sum(not rules.in_band(len(c), len(c) / len(compressor.compress(c))) for c in chunks)
    return ratio, len(chunks), bad


def measure(text: bytes | None, rules: QualityRules, compressor: zstandard.ZstdCompressor) -> tuple:
    """The result columns of :func:`score_quality` after ``doc_id``; the verdict comes last."""
    text = text or b""
    words = split_words(text, lower=False)
    letters = b"".join(words)
    chars = int(np.count_nonzero((np.frombuffer(letters, np.uint8) & 0xC0) != 0x80))
    repeats = repeated_words(words, rules.window_words)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    ratio, chunks, bad = compression(text, rules, compressor)
    kept = (not failed and rules.in_band(len(text), ratio)
            and bad <= rules.max_bad_chunk_share * chunks)
    return (len(words), chars, len(letters) - len(letters.translate(None, SYMBOLS)),
            repeated_lines(text), repeats, failed, ratio, chunks, bad, kept)


def score_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Counts, compression ratios and the verdict for each row of ``doc_id, text``.

    A null or empty text has zero counts and is not kept.  Repeated rows are
    scored each for itself; other columns of ``docs`` are ignored.
    """
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, base_failed boolean, ratio double, n_chunks long, "
              "n_bad_chunks long, kept boolean")

    def batches(source):
        compressor = zstandard.ZstdCompressor(level=rules.level)
        for batch in source:
            rows = [measure(text, rules, compressor) for text in batch["body"]]
            yield [batch["doc_id"], *as_columns(rows, 10)]

    return map_rows(with_id(docs), schema, batches)


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged.

    Each text is judged where it lies, without a shuffle or a join by id, so
    rows with a null or repeated ``doc_id`` are judged by their own text.
    """
    def verdicts(texts: list[bytes | None]) -> list[bool]:
        compressor = zstandard.ZstdCompressor(level=rules.level)
        return [measure(text, rules, compressor)[-1] for text in texts]

    return filter_rows(docs, verdicts)
