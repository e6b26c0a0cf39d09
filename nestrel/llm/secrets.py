"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression. Before any text is matched, the literal parts
that a match must contain are turned into a Boolean query of trigrams: every
clause must hold, a clause holds if one of its strings can occur, and a string
can occur only where all its trigrams do. An index of trigram postings answers
these queries by intersection, and only the candidates are matched against the
expression. A rule without mandatory trigrams, such as a run of hex digits,
has every text as its candidate.

Everything runs as DataFrame expressions. The expressions must mean the same to
Java as to Python, which derives the trigrams while the plan is built.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestrel.llm.batches import unused_name


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters.

    ``value_at`` is the group that holds the text before the secret itself, which stays when it is redacted.
    A rule with ``whole`` is redacted before the others, whose matches could cut its own in two.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    redact: str = ""
    replacement: str = ""
    whole: bool = False


_NAMES = r"(?i:(password|passwd|secret|token|api_?key))"
_ASSIGNED = _NAMES + r"""["']?\x20*[:=]\x20*["']?"""

# A private key reaches to its END line over anything that stands in or around the lines of a key: headers, quotes,
# escaped line ends, marks of comments and citations. Without an END line it reaches over the lines that are long enough
# for a key, and a shorter last one. The repeats are possessive, so long keys need neither stack nor second tries.
_KEY_BEGIN = r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
_KEY_TO_END = r"""(?:[A-Za-z0-9+/=\\\x20\t\r\n"'`,;:>#*|]++|-(?!--))*+-{5,6}END [A-Z ]*PRIVATE KEY-----"""
_KEY_GAP = r"""(?:\\+[rnt]|[\x20\t\r\n"'`,;>#*|+\\]|-(?!-))*+"""
_KEY_BREAK = r"(?:\\+[rnt]|[\x20\t\r\n>#*|]|-(?!-))*+"
_KEY_HEADERS = rf"(?:{_KEY_GAP}[A-Z][A-Za-z]*-[A-Z][A-Za-z]*:[^\r\n\\]*+)*+"
_KEY_LINES = rf"(?:{_KEY_GAP}[A-Za-z0-9+/=]{{32,}}+)*+(?:{_KEY_BREAK}[A-Za-z0-9+/=]++(?![^\r\n\\\"']))?+"
_PRIVATE_KEY = f"{_KEY_BEGIN}(?:{_KEY_TO_END}|{_KEY_HEADERS}{_KEY_LINES})"

#: The rules in the order in which spans that start together are listed.
BASE_RULES = (
    SecretRule("assign", _ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 6, 2, f"({_ASSIGNED})[A-Za-z0-9+/_.=-]{{6,}}", "$1"),
    SecretRule("access", "AKIA[A-Z0-9]+", 20, 0, "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]+", 24, 0, "[0-9a-f]{24,}"),
)
#: Well-known key formats besides those.
FURTHER_RULES = (
    SecretRule("private_key", _PRIVATE_KEY, 1, 0, _PRIVATE_KEY, whole=True),
    SecretRule("hosting_token", "gh[pousr]_[A-Za-z0-9]+", 40, 0, "gh[pousr]_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + FURTHER_RULES

#: Alternatives that a clause may have before the string at hand is closed.
MOST_ALTERNATIVES = 64


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Clauses of alternative strings, in lower case: any match holds one string of each clause."""
    clauses: list[set[str]] = []

    def exact(items) -> set[str] | None:
        """All texts that ``items`` can match, if there are few."""
        found = {""}
        for item in items:
            ways = choices(item)
            if ways is None or len(found) * len(ways) > MOST_ALTERNATIVES:
                return None
            found = {a + b for a in found for b in ways}
        return found

    def choices(item) -> set[str] | None:
        name, value = str(item[0]), item[1]
        if name == "LITERAL":
            return {chr(value).lower()}
        if name == "IN" and all(str(part[0]) == "LITERAL" for part in value):
            return {chr(part[1]).lower() for part in value}
        if name == "SUBPATTERN":
            return exact(value[-1])
        if name == "BRANCH":
            ways = [exact(branch) for branch in value[1]]
            return None if None in ways else set().union(*ways)
        if name == "MAX_REPEAT" and value[1] == 1:
            ways = exact(value[2])
            return None if ways is None else ways | ({""} if value[0] == 0 else set())
        return None

    open_strings = {""}
    for item in re._parser.parse(pattern):
        ways = choices(item)
        if ways is None or len(open_strings) * len(ways) > MOST_ALTERNATIVES:
            clauses.append(open_strings)
            open_strings = ways or {""}
        else:
            open_strings = {a + b for a in open_strings for b in ways}
    clauses.append(open_strings)
    # A string says nothing new if another is part of it.
    return [{s for s in clause if not any(o != s and o in s for o in clause)} for clause in clauses]


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """All clauses must hold; a clause holds if all trigrams of one of its strings occur. Empty: any text may match."""
    cut = lambda string: sorted({string[k : k + 3] for k in range(len(string) - 2)})
    useful = [clause for clause in mandatory_strings(pattern) if min(map(len, clause)) >= 3]
    return [[cut(string) for string in sorted(clause)] for clause in useful]


def trigram_postings(texts: DataFrame, trigrams: Sequence[str], key: str, text: str) -> DataFrame:
    """``trigram, key``: a row for each of ``trigrams`` that occurs in a text, in either letter case."""
    lower = F.lower(F.col(text))
    present = F.array_compact(F.array(*[F.when(lower.contains(gram), F.lit(gram)) for gram in trigrams]))
    return texts.select(F.explode(present).alias("trigram"), F.col(key).alias("key"))


def candidates(postings: DataFrame, queries: dict[str, list[list[list[str]]]]) -> DataFrame:
    """``key, kinds``: intersect the postings and list the rules that a text is a candidate of."""
    held = postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def met(query: list[list[list[str]]]) -> Column:
        every = lambda grams: F.size(F.array_except(F.array(*map(F.lit, grams)), F.col("held"))) == 0
        return reduce(Column.__and__, [reduce(Column.__or__, map(every, clause)) for clause in query])

    kinds = F.array_compact(F.array(*[F.when(met(query), F.lit(kind)) for kind, query in queries.items()]))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def with_candidates(docs: DataFrame, rules: Sequence[SecretRule], text: str, name: str) -> DataFrame:
    """``docs`` with an array column ``name`` of the rules that the trigram index can't rule out."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    free = [kind for kind, query in queries.items() if not query]
    indexed = {kind: query for kind, query in queries.items() if query}
    always = F.array(*map(F.lit, free)) if free else F.array().cast("array<string>")
    if not indexed:
        return docs.withColumn(name, always)
    # Texts are keyed by a hash: those that share one share their postings, which can only add candidates.
    key = unused_name(docs, "_text_key")
    keyed = docs.withColumn(key, F.xxhash64(text))
    grams = sorted({gram for query in indexed.values() for clause in query for string in clause for gram in string})
    found = candidates(trigram_postings(keyed, grams, key, text), indexed)
    found = found.select(F.col("key").alias(key), F.col("kinds").alias(name))
    joined = keyed.join(found, key, "left")
    return joined.select(
        *docs.columns, F.concat(always, F.coalesce(F.col(name), F.array().cast("array<string>"))).alias(name)
    )


def matches(text: Column, rule: SecretRule, order: int) -> Column:
    """The rule's spans in a text: structs of start, order, kind and end, counted in code points.

    The texts between the matches and the matches themselves alternate, so their lengths add up to positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    span = "struct<start:int,order:int,kind:string,stop:int>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        stop = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.struct(
            start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), stop.alias("stop")
        )
        kept = F.when(F.length(part["value"]) >= rule.least, F.concat(so_far["spans"], F.array(found)))
        return F.struct(stop.alias("at"), F.coalesce(kept, so_far["spans"]).alias("spans"))

    return F.aggregate(parts, nothing, add, lambda done: done["spans"])


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, secrets``: the spans of all rules in each whole text, one row for each row of ``docs``.

    ``secrets`` is an array of structs (start, order, kind, stop), sorted by start and then by the rules' order; it is
    empty for null and empty texts. Matches of one rule don't overlap; those of different rules may.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = with_candidates(rows, rules, "text", "kinds")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,stop:int>>")
    found = [
        # One quick look spares most texts the work of splitting.
        F.when(
            F.array_contains("kinds", rule.kind) & F.col("text").rlike(rule.redact or rule.pattern),
            matches(F.col("text"), rule, order),
        ).otherwise(none)
        for order, rule in enumerate(rules)
    ]
    return marked.select(F.col("id").alias(doc_id), F.array_sort(F.concat(*found)).alias("secrets"))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[REDACTED]``; other columns and all rows stay."""
    kinds = unused_name(docs, "_secret_kinds")
    marked = with_candidates(docs, rules, text, kinds)
    clean = F.col(text)
    for rule in sorted(rules, key=lambda rule: not rule.whole):
        replaced = F.regexp_replace(clean, F.lit(rule.redact), F.lit(f"{rule.replacement}[REDACTED]"))
        clean = F.when(F.array_contains(kinds, rule.kind), replaced).otherwise(clean)
    return marked.withColumn(text, clean).select(*docs.columns)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
