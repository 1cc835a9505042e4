"""Find secrets with regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over trigrams that any
match must contain.  Posting lists of these trigrams are intersected, and only
the documents that remain are searched.  A rule without such trigrams searches
every document.  All work on documents is DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: More alternative strings than this in one place count as unknown text.
MAX_STRINGS = 64
#: Matches are located in runs of this many, because adding to an array copies it.
RUN = 64
SPANS = "array<struct<start:int,place:int,kind:string,end:int,size:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and the least length of one group of a match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
)
EXTRA_RULES = (
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


def _strings(part: tuple) -> set[str] | None:
    """The strings that one element of an expression can match, or None if not a few."""
    op, value = str(part[0]), part[1]
    if op == "LITERAL":
        return {chr(value).lower()}
    if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if op == "SUBPATTERN":
        return _sequence(value[-1])
    if op == "BRANCH":
        options = [_sequence(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if op == "MAX_REPEAT" and value[1] == 1:
        inner = _sequence(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence(parts) -> set[str] | None:
    """The strings that a whole sequence can match, or None if not a few."""
    found = {""}
    for part in parts:
        more = _strings(part)
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams (in lower case) that a text needs to match a regular expression.

    Every clause must hold; a clause holds if the text has all trigrams of one
    of its alternatives.  No clauses: any text may match.
    """
    clauses, run = [], {""}

    def close() -> None:
        if min(map(len, run)) >= 3:
            options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
            # An alternative that asks for more than another one adds nothing.
            clauses.append(sorted((o for o in options if not any(p < o for p in options)), key=sorted))

    for part in regex_tree.parse(pattern):
        strings = _strings(part)
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, strings)}
        else:
            close()
            run = strings if strings is not None else {""}
    close()
    return clauses


def posting_lists(docs: DataFrame, grams: list[str]) -> DataFrame:
    """``gram, doc_id`` for each of ``grams`` that a text contains, case ignored."""
    text = F.lower("text")
    present = F.array_compact(F.array(*[F.when(F.contains(F.col("_text"), F.lit(g)), F.lit(g)) for g in grams]))
    return docs.select("doc_id", text.alias("_text")).select("doc_id", F.explode(present).alias("gram"))


def candidates(spark: SparkSession, postings: DataFrame, queries: dict[str, list]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query each document satisfies."""
    terms = [(kind, c, a, len(grams), len(clauses), gram) for kind, clauses in queries.items()
             for c, clause in enumerate(clauses) for a, grams in enumerate(clause) for gram in sorted(grams)]
    wanted = spark.createDataFrame(terms, "kind string, clause int, option int, n_grams int, n_clauses int, gram string")
    return (postings.join(F.broadcast(wanted), "gram")
            .groupBy("doc_id", "kind", "clause", "option", "n_grams", "n_clauses").agg(F.count_distinct("gram").alias("n"))
            .where("n = n_grams")
            .groupBy("doc_id", "kind", "n_clauses").agg(F.count_distinct("clause").alias("n"))
            .where("n = n_clauses")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def rule_spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Spans of a rule's matches as ``start, place, kind, end`` in code points."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                           F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
                           F.split(text, rule.pattern, -1).alias("gap"))
    # A match starts where the texts between and within the earlier matches end.
    none = F.array().cast(SPANS)

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["gap"])
        end = begin + F.coalesce(F.length(m["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"), F.length(m["part"]).alias("size"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_run(found: Column, run: Column) -> Column:
        before = F.struct(F.element_at(found, -1)["at"].alias("at"), none.alias("spans"))
        return F.concat(found, F.array(F.aggregate(run, before, step)))

    def located(matches: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(RUN)), lambda k: F.slice(matches, k, F.lit(RUN)))
        start = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
        return F.aggregate(runs, start, add_run, lambda found: F.flatten(F.transform(found, lambda run: run["spans"])))

    # As the only element of an array the matches are computed once, not for every run.
    spans = F.flatten(F.transform(F.array(matches), located))
    return F.filter(spans, lambda s: s["size"] >= rule.min_length)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + EXTRA_RULES) -> DataFrame:
    """``doc_id, found`` for each row: an array of ``start, place, kind, end, size``, by start and rule.

    A null text is empty, and an empty text has no secrets.  Repeated rows give
    repeated results; columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    grams = sorted({g for clauses in queries.values() for clause in clauses for option in clause for g in option})
    indexed = {kind: clauses for kind, clauses in queries.items() if clauses}
    none = F.array().cast(SPANS)
    if indexed:
        found = candidates(docs.sparkSession, posting_lists(docs, grams), indexed)
        found = found.withColumnRenamed("doc_id", "_id")
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    spans = []
    for place, rule in enumerate(rules):
        possible = (F.array_contains("kinds", rule.kind) if rule.kind in indexed else F.lit(True))
        spans.append(F.when(possible & F.rlike("text", F.lit(rule.pattern)),
                            rule_spans(F.col("text"), rule, place)).otherwise(none))
    return docs.select("doc_id", F.array_sort(F.concat(*spans)).alias("found"))


def span_text(found: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
