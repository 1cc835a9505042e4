"""Token counts of document sections from one encoding of the whole document.

A byte-level vocabulary reproduces a text exactly, so the lengths of its tokens
give the span of each.  Tokens are then joined to sections by position.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from marketforge.llm.text import map_rows, with_id

#: How byte-level vocabularies of this family cut text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Longer runs of white space are encoded apart, since the pattern above overflows the stack on
#: very long ones.  The characters are those that it takes for white space.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: A vocabulary file above this size is refused: it is sent to every task.
MAX_VOCABULARY_BYTES = 64_000_000

_encoders: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the byte length of each token; built once per worker process."""
    key = hash(ranks)
    if key not in _encoders:
        table = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks.splitlines() if line)}
        lengths = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            lengths[rank] = len(token)
        _encoders[key] = (tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                                            special_tokens={}), lengths)
    return _encoders[key]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of a text.  The last character of a run of white space goes with the word after it."""
    tokens, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[done:run.start()])
        tokens += encoding._encode_single_piece(text[run.start():end])
        done = end
    return tokens + encoding.encode_ordinary(text[done:])


def line_sections(body: bytes) -> np.ndarray:
    """Start bytes of the lines of a text; a line feed belongs to the line that it ends."""
    starts = np.flatnonzero(np.frombuffer(body, np.uint8) == 10) + 1
    return np.concatenate(([0], starts[starts < len(body)]))


def share_tokens(token_ends: np.ndarray, section_starts: np.ndarray, size: int) -> np.ndarray:
    """Tokens of each section: a token goes to the section that holds most of its bytes.

    On a tie the earlier section gets it.  ``section_starts`` begins with 0, and
    every token is counted exactly once.
    """
    starts = np.concatenate(([0], token_ends[:-1]))
    section_ends = np.concatenate((section_starts[1:], [size]))
    owner = np.searchsorted(section_starts, starts, "right") - 1
    last = np.searchsorted(section_starts, token_ends - 1, "right") - 1
    for k in np.flatnonzero(owner != last):
        pieces = np.arange(owner[k], last[k] + 1)
        held = np.minimum(section_ends[pieces], token_ends[k]) - np.maximum(section_starts[pieces], starts[k])
        owner[k] = pieces[np.argmax(held)]
    return np.bincount(owner, minlength=len(section_starts))


def count_tokens(docs: DataFrame, vocabulary: str | None = None,
                 sections: Callable[[bytes], np.ndarray] = line_sections) -> DataFrame:
    """One row per document and section: span in code points (end exclusive) and tokens.

    ``sections`` returns the start bytes of a text's sections, 0 first.  A null
    or empty text is one empty section without tokens.  Repeated rows are
    counted each for itself.
    """
    with open(vocabulary or default_vocabulary(), "rb") as file:
        ranks = file.read(MAX_VOCABULARY_BYTES + 1)
    if len(ranks) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"vocabulary file exceeds {MAX_VOCABULARY_BYTES} bytes")
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def rows(doc_id: int, body: bytes | None) -> list[np.ndarray]:
        if not body:
            return [np.array([x]) for x in (0, 0, 0, 0)]
        encoding, lengths = encoder(sent.value)
        ends = np.cumsum(lengths[np.array(encode(encoding, body.decode()), np.int64)])
        starts = sections(body)
        chars = np.concatenate(([0], np.cumsum((np.frombuffer(body, np.uint8) & 0xC0) != 0x80)))
        return [np.arange(len(starts)), chars[starts], chars[np.concatenate((starts[1:], [len(body)]))],
                share_tokens(ends, starts, len(body))]

    def batches(source):
        for batch in source:
            for lo in range(0, len(batch["body"]), 256):
                ids, bodies = batch["doc_id"][lo:lo + 256], batch["body"][lo:lo + 256]
                parts = [rows(doc_id, body) for doc_id, body in zip(ids, bodies)]
                repeated = [doc_id for doc_id, part in zip(ids, parts) for _ in part[0]]
                yield [repeated, *(np.concatenate(column) for column in zip(*parts))]

    return map_rows(with_id(docs), "doc_id long, section long, start long, end long, n_tokens long", batches)
