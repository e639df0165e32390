"""Finding secrets in texts by regular expressions behind a trigram index.

Every rule's expression is turned into a Boolean query over trigrams that any match must contain. Postings for those
trigrams are gathered from the texts, the queries are answered by intersecting them, and only the candidates are
searched with the expression. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re._constants as c
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Key-value assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),  # runs are matched whole, so shorter ones need no look
)
#: Formats of well-known services, private keys, signed web tokens and logins in addresses.
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("login", r"[a-z][a-z0-9+.]*://[^\s/:@]+:[^\s/:@]+@"),
)

#: An alternative is a set of trigrams that occur together; one alternative of each clause must hold.
Query = list[list[frozenset[str]]]

#: Strings that a part of an expression may stand for, at most; with more, the part is taken as anything.
_MOST_STRINGS = 32


def trigram_query(pattern: str) -> Query:
    """The clauses that the lower-cased text of every match fulfils; none if the expression demands no trigram."""
    clauses: Query = []

    def close(strings: set[str]) -> None:
        alternatives = [frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)]
        if all(alternatives):  # one that demands all of another and more adds nothing
            clauses.append([a for a in dict.fromkeys(alternatives) if not any(b < a for b in alternatives)])

    def walk(items) -> None:
        strings = {""}
        for item in items:
            known = _strings([item])
            if known is not None and len(strings) * len(known) <= _MOST_STRINGS:
                strings = {a + b for a in strings for b in known}
                continue
            close(strings)
            strings = known if known is not None else {""}
            if item[0] is c.SUBPATTERN:
                walk(item[1][3])
            elif item[0] in _REPEATS and item[1][0] > 0:
                walk(item[1][2])
        close(strings)

    walk(parser.parse(pattern))
    return clauses


_REPEATS = (c.MAX_REPEAT, c.MIN_REPEAT, c.POSSESSIVE_REPEAT)


def _strings(items) -> set[str] | None:
    """All lower-case strings that a sequence can match, or None if they are too many or unknown."""
    out = {""}
    for kind, value in items:
        if kind is c.LITERAL:
            part = {chr(value).lower()}
        elif kind is c.IN and all(x[0] is c.LITERAL for x in value):
            part = {chr(x[1]).lower() for x in value}
        elif kind is c.SUBPATTERN:
            part = _strings(value[3])
        elif kind is c.BRANCH:
            options = [_strings(x) for x in value[1]]
            part = None if None in options else set().union(*options)
        elif kind in _REPEATS and value[1] == 1:
            part = _strings(value[2])
            part = part if part is None or value[0] else part | {""}
        else:
            part = None
        if part is None or len(out) * len(part) > _MOST_STRINGS:
            return None
        out = {a + b for a in out for b in part}
    return out


def _candidates(docs: DataFrame, key: str, text: str, queries: dict[str, Query]) -> DataFrame:
    """``_key`` and ``_rules``: for each text that fulfils some rule's query, the kinds of those rules."""
    trigrams = sorted({t for query in queries.values() for clause in query for some in clause for t in some})
    lower = F.lower(text)
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(lower, t))
    postings = docs.select(F.col(key).alias("_key"), F.explode(present).alias("trigram"))
    # Intersecting the postings: an alternative holds for a text that is in the postings of all its trigrams.
    found = postings.groupBy("_key").agg(F.collect_set("trigram").alias("found"))

    def holds(query: Query) -> Column:
        every = F.lit(True)
        for clause in query:
            some = F.lit(False)
            for alternative in clause:
                some |= F.size(F.array_except(F.array(*map(F.lit, sorted(alternative))), "found")) == 0
            every &= some
        return every

    kinds = F.array_compact(F.array(*(F.when(holds(query), F.lit(kind)) for kind, query in queries.items())))
    return found.select("_key", kinds.alias("_rules")).where(F.size("_rules") > 0)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The places of a rule's matches, in characters: what lies between matches tells where each one starts."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    wanted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches

    def place(parts: Column) -> Column:
        gaps, found, valued = parts["gaps"], parts["found"], parts["valued"]
        ends = F.aggregate(
            F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match")),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
            lambda done, x: F.struct(
                (done["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
                F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + F.length(x["gap"])).alias("start"),
                    (done["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end")))).alias("spans")),
            lambda done: done["spans"])
        long_enough = F.filter(F.arrays_zip(ends.alias("span"), valued.alias("value")),
                               lambda x: F.length(x["value"]) >= rule.least)
        return F.transform(long_enough, lambda x: F.struct(
            x["span"]["start"].alias("start"), F.lit(rank).alias("rank"), x["span"]["end"].alias("end"), F.lit(rule.kind).alias("kind")))

    # A lambda binds the arrays once, so that each expression runs once over a text.
    parts = F.array(F.struct(F.split(text, rule.pattern, -1).alias("gaps"), matches.alias("found"), wanted.alias("valued")))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.flatten(F.transform(parts, place)))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find all secrets in each text: ``key`` and ``secrets``, an array of ``(start, rank, end, kind)``.

    ``start`` and ``end`` (exclusive) count characters; ``rank`` is the rule's number. Matches of a rule don't overlap,
    matches of different rules may. Null and empty texts have none. Repeated rows are each reported; other columns
    are ignored.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    docs = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("_text"))
    found = docs.join(_candidates(docs, key, "_text", queries), F.col(key).eqNullSafe(F.col("_key")), "left")
    spans = []
    for rank, rule in enumerate(rules):
        places = _spans(F.col("_text"), rule, rank)
        spans.append(F.when(F.array_contains("_rules", rule.kind), places) if rule.kind in queries else places)
    return found.select(key, F.sort_array(F.flatten(F.array_compact(F.array(*spans)))).alias("secrets"))
