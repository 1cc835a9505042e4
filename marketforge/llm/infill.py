"""Fill-in-the-middle transformation: cut texts at word boundaries and reorder the pieces.

A text is a run of units: words of plain letters and single other characters.
One full match of ``(unit)*`` keeps the end of every repetition, which gives
both the number of units and every place where the text may be cut.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketforge.llm.text import as_columns, map_rows, with_id

UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
_NO_LETTER = regex.compile(r"[^A-Za-z]")

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Longer texts are matched in stretches of about this many characters, since a match
#: takes some 150 bytes a unit.  Stretches end at the end of a unit, so units stay the same.
STRETCH = 1_000_000


@dataclass(frozen=True)
class InfillRules:
    """Shares of the forms, in percent, and the seed of the draws."""

    seed: int = 1
    plain_percent: int = 10
    suffix_first_percent: int = 20


def unit_ends(text: str, stretch: int = STRETCH) -> np.ndarray:
    """Where each unit of ``text`` ends, in code points."""
    found, start = [np.empty(0, np.int64)], 0
    while start < len(text):
        end = len(text)
        if end - start > stretch and (cut := _NO_LETTER.search(text, start + stretch)):
            end = cut.end()
        found.append(np.array(UNITS.fullmatch(text, start, end).ends(1), np.int64))
        start = end
    return np.concatenate(found)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 that depend only on the id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def rearrange(doc_id: int | None, text: str, rules: InfillRules) -> tuple:
    """Number of units, form, length of prefix and middle, and the new text."""
    ends = unit_ends(text)
    first, second, third, fourth = draws(doc_id, rules.seed)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or third % 100 >= 100 - rules.plain_percent:
        return len(ends), "plain", None, None, text
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    start, end = (int(ends[k - 1]) if k else 0 for k in (low, high))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if fourth % 100 < rules.suffix_first_percent:
        return len(ends), "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return len(ends), "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, rules: InfillRules = InfillRules()) -> DataFrame:
    """Each text in training order: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the units.  Forms are ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first) and ``plain``, the text as it is; plain texts have null lengths.
    A null or empty text is plain and empty, and so is kept plain any text that
    already holds one of the marks.  Rows with the same id and text get the same
    result; a null id draws as an id of its own.  Other columns are ignored.
    """
    def batches(source):
        for batch in source:
            for lo in range(0, len(batch["body"]), 64):
                ids, bodies = batch["doc_id"][lo:lo + 64], batch["body"][lo:lo + 64]
                rows = [rearrange(doc_id, (body or b"").decode(), rules) for doc_id, body in zip(ids, bodies)]
                yield [ids, *as_columns(rows, 5)]

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_rows(with_id(docs), schema, batches)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, rebuilt from a rearranged text and its form."""
    pieces = F.split(output, "<[PSM]>", -1)
    return (F.when(F.col(form) == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
            .when(F.col(form) == "spm", F.concat(pieces[2], pieces[3], pieces[1]))
            .otherwise(F.col(output)))
