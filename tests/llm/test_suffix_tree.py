"""The suffix tree against a plain version in dictionaries, on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from marketforge.llm import suffix_tree
from marketforge.llm.suffix_tree import TreeParams

SCHEMA = "doc_id long, text string"


def made_up_rows(seed: int, count: int) -> list[tuple[int, str | None]]:
    """Invented texts in which some words tend to follow others."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcde", k=3)) for _ in range(40)]
    follow = {word: rng.choices(words, k=3) for word in words}
    texts = []
    for _ in range(count):
        text = [rng.choice(words)]
        while len(text) < 30:
            text.append(rng.choice(follow[text[-1]]) if rng.random() < 0.8 else rng.choice(words))
        texts.append(" ".join(text))
    return list(enumerate([*texts, texts[0], None, "", "Once", "a a a a a a a a a"]))


def tokens_of(text: str | None) -> tuple[str, ...]:
    return (*(text or "").lower().split(), "\n")


def plain_model(texts: list[str | None], params: TreeParams):
    """The log10 probability of a text, and the chance of one word after others."""
    counts = [Counter() for _ in range(params.depth + 1)]
    for text in map(tokens_of, texts):
        for size, table in enumerate(counts, 1):
            table.update(text[k:k + size] for k in range(len(text) - size + 1))
    total, distinct = sum(counts[0].values()), len(counts[0])
    states = {}

    def chance(context: tuple[str, ...], word: str) -> float:
        if not context:
            return (counts[0][(word,)] + 1) / (total + distinct + 1)
        shorter = chance(context[1:], word)
        if context not in states:
            return shorter
        after, whole, left = states[context]
        return (after.get(word, 0) + left * shorter) / whole

    for table, longer in zip(counts, counts[1:]):
        following = defaultdict(dict)
        for gram, n in longer.items():
            if n >= params.min_count and table[gram[:-1]] >= params.min_context:
                following[gram[:-1]][gram[-1]] = n
        for context, after in following.items():
            seen = table[context]
            gain = sum(n * math.log(n / seen / chance(context[1:], word)) for word, n in after.items())
            if gain > params.min_gain * len(after):
                smooth = params.smoothing * len(after)
                states[context] = (after, seen + smooth, seen - sum(after.values()) + smooth)

    def score(text: str | None) -> float:
        words = tokens_of(text)
        return sum(math.log10(chance(words[max(0, k - params.depth):k], word)) for k, word in enumerate(words))

    return score, chance, states, [gram[0] for gram in counts[0]]


def test_scores_match_the_plain_model(spark):
    # With this share some keys are sent to every task and others are joined.
    params = TreeParams(depth=3, common_share=0.01)
    training, held_out = made_up_rows(1, 60), made_up_rows(1, 80)
    score, chance, states, words = plain_model([text for _, text in training], params)
    assert {len(context) for context in states} == {1, 2, 3}
    context = next(context for context in states if len(context) == 2)
    assert sum(chance(context, word) for word in [*words, "unseen"]) == pytest.approx(1)

    docs = spark.createDataFrame(held_out, SCHEMA).repartition(3)
    found = suffix_tree.score_texts(docs, spark.createDataFrame(training, SCHEMA).repartition(4), params).collect()
    assert len(found) == len(held_out)
    known = Counter(word for _, text in training for word in tokens_of(text))
    total, texts = sum(known.values()), dict(held_out)
    for row in found:
        tokens = tokens_of(texts[row.doc_id])
        assert (row.n_tokens, row.train_tokens) == (len(tokens), total)
        assert row.n_known == sum(word in known for word in tokens)
        assert row.base_score == pytest.approx(sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in tokens))
        assert row.score == pytest.approx(score(texts[row.doc_id]))


def test_contexts_help_on_texts_held_out(spark):
    rows = made_up_rows(2, 200)
    found = suffix_tree.score_texts(spark.createDataFrame(rows[150:200], SCHEMA), spark.createDataFrame(rows[:150], SCHEMA)).collect()
    assert sum(row.score for row in found) > 0.85 * sum(row.base_score for row in found)


def test_more_of_the_same_corpus_gives_more_contexts(spark):
    sizes = [suffix_tree.learn_tree(spark.createDataFrame(made_up_rows(3, n), SCHEMA), TreeParams())[0].count() for n in (20, 80)]
    assert sizes[1] > 1.5 * sizes[0]
