"""The fill-in-the-middle transformation against a plain search for units, and as an exact round trip."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marketforge.llm import infill


def plain_cut(doc_id: int, text: str) -> tuple:
    """The same result from a list of units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_match_a_plain_cut_and_come_back(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abXYZ éß漢🙂\n\r\t\x00<>PSM&1", k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "a", " ", "has <P> inside", "<S>", "<P", "S>", "word" * 5000, "<<P<S<M>>"]
    rows = [("clash", text, doc_id) for doc_id, text in enumerate(texts)] + [("clash", texts[0], 0)]
    docs = spark.createDataFrame(rows, "output string, text string, doc_id int").repartition(3)
    found = infill.fill_in_middle(docs).withColumn("back", infill.restored()).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        assert tuple(row)[1:6] == plain_cut(row.doc_id, text)
        assert row.back == text
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("stretch", [1, 2, 7, 1000])
def test_long_texts_have_the_same_units(stretch):
    rng = random.Random(stretch)
    for _ in range(200):
        text = "".join(rng.choices("aB c1é", k=rng.randint(0, 40)))
        expected = [match.end() for match in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        assert infill.unit_ends(text, stretch).tolist() == expected


def test_a_null_id_is_accepted(spark):
    docs = spark.createDataFrame([(None, "some words to cut")], "doc_id long, text string")
    row = infill.fill_in_middle(docs).withColumn("back", infill.restored()).first()
    assert row.doc_id is None and row.back == "some words to cut"
