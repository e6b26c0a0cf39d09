"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

Regular expressions find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual forms. Texts also mention the same data loosely: a phone
number without its country code, a card number with a digit mistyped, an
address with "(at)". Whether such a mention is personal data depends on the rest
of the document. All mentions of a text are therefore variables of one random
field: each has a potential for its form and the words before it, neighbours in
the text are linked, and so are distant mentions that repeat or resemble each
other. Loopy belief propagation makes linked mentions agree; loose mentions that
end up as personal data are added to the patterns' spans, which always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrel.llm.batches import sample_texts, text_slices

#: Kinds of personal data, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
#: The label of a mention that is no personal data.
OTHER = len(KINDS)
#: How sure the random field must be to add a mention.
SURE = 0.75

_ANYTHING = re.compile(r"[0-9@]|[(\[]at[)\]]| at [^ ]+ dot ")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w.+@-])\(?[0-9][0-9 ().-]{5,40}[0-9](?![\w@-])")
_SPELT_MAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64} ?(?:\(at\)|\[at\]) ?[\w-]{1,64} ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z]{2,}"
    r"|(?<![\w.+-])[\w.+-]{1,64} at [\w-]{1,64} dot [A-Za-z]{2,}"
)
_NO_DIGIT = re.compile("[^0-9]")
_SPELT_SIGNS = re.compile(r"[(\[ ]+(?:at|dot)[)\] ]+|[^a-z0-9]")
_CUES = tuple(
    re.compile(cue, re.I)
    for cue in (r"\b(?:e-?mail|contact)\b", r"\b(?:ip|host|server)\b", r"\b(?:card|visa|credit)\b", r"\b(?:tel|phone|call|mobile|fax)\b")
)


class Mention(NamedTuple):
    start: int
    kind: int  # OTHER: a loose mention, to be decided
    stop: int


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_mentions(text: str) -> list[Mention]:
    """The patterns' matches: leftmost and non-overlapping for each kind, those that fail their check dropped."""
    found = []
    low, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := _DOMAIN.match(text, at + 1)):
            found.append(Mention(start, 0, match.end()))
            low = match.end()
        at = text.find("@", max(low, at + 1))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(Mention(match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Mention(match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
            found.append(Mention(match.start(), 3, match.end()))
    return sorted(found)


def loose_mentions(text: str, known: list[Mention]) -> list[Mention]:
    """Further numbers of 7 digits or more and spelt-out addresses that touch no known mention."""
    taken = sorted((mention.start, mention.stop) for mention in known)
    starts = np.array([start for start, _ in taken], np.int64)
    reach = np.maximum.accumulate(np.array([stop for _, stop in taken], np.int64)) if taken else starts
    found = []
    for pattern in (_NUMBER, _SPELT_MAIL):
        for match in pattern.finditer(text):
            before = np.searchsorted(starts, match.end()) - 1
            if before >= 0 and reach[before] > match.start():
                continue
            if pattern is _SPELT_MAIL or len(_NO_DIGIT.sub("", match[0])) >= 7:
                found.append(Mention(match.start(), OTHER, match.end()))
    return found


def features(text: str, mention: Mention) -> np.ndarray:
    """The form of a mention and the cues before it, without the signs by which the patterns tell the kinds."""
    written = text[mention.start : mention.stop]
    before = text[max(0, mention.start - 24) : mention.start]
    digits = len(_NO_DIGIT.sub("", written))
    letters = any(map(str.isalpha, written))
    form = [1, letters, *(not letters and low <= digits < high for low, high in ((0, 9), (9, 12), (12, 16), (16, 17), (17, 99)))]
    form += [written.count(".") == 3 and not letters, "(" in written, "-" in written, " " in written]
    return np.array(form + [bool(cue.search(before)) for cue in _CUES], float)


def keys(text: str, mention: Mention) -> list[str]:
    """Mentions that share a key repeat or resemble each other."""
    written = text[mention.start : mention.stop]
    digits = _NO_DIGIT.sub("", written)
    if any(map(str.isalpha, written)):
        return [f"mail {_SPELT_SIGNS.sub('', written.lower())}"]
    found = [f"end {digits[-7:]}"]
    return found + [f"card {digits[:6]} {digits[-4:]}", f"half {digits[:10]}"] if len(digits) >= 12 else found


@dataclass(frozen=True)
class MentionModel:
    """Log-potentials: ``form`` by feature and label, ``next_to`` of neighbouring labels, ``same`` for links that agree."""

    form: np.ndarray
    next_to: np.ndarray
    same: float


def links(text: str, mentions: list[Mention]) -> np.ndarray:
    """Pairs of mentions that share a key, each with the next one only, so a long list gives few links."""
    last: dict[str, int] = {}
    found = set()
    for at, mention in enumerate(mentions):
        for key in keys(text, mention):
            if key in last:
                found.add((last[key], at))
            last[key] = at
    return np.array(sorted(found), np.int64).reshape(-1, 2)


def marginals(model: MentionModel, text: str, mentions: list[Mention], rounds: int = 20) -> np.ndarray:
    """The probability of each label for each mention, by loopy belief propagation; patterns' mentions are settled."""
    own = np.stack([features(text, mention) for mention in mentions]) @ model.form
    for at, mention in enumerate(mentions):
        if mention.kind != OTHER:
            own[at] = -30
            own[at, mention.kind] = 0
    chain = np.stack([np.arange(len(mentions) - 1), np.arange(1, len(mentions))], 1)
    skip = links(text, mentions)
    pairs = np.concatenate([chain, skip])
    agree = np.eye(OTHER + 1) * model.same
    joint = np.concatenate([np.repeat(model.next_to[None], len(chain), 0), np.repeat(agree[None], len(skip), 0)])
    # Every link sends a message either way; message k answers message k + len(pairs).
    source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    joint = np.concatenate([joint, joint.transpose(0, 2, 1)])
    sent = np.zeros((len(source), OTHER + 1))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, sent)
        rest = belief[source] - np.roll(sent, len(pairs), 0)
        fresh = np.logaddexp.reduce(rest[:, :, None] + joint, 1)
        fresh -= np.logaddexp.reduce(fresh, 1)[:, None]
        change = np.abs(fresh - sent).max(initial=0)
        sent = 0.5 * sent + 0.5 * fresh
        if change < 1e-3:
            break
    belief = own.copy()
    np.add.at(belief, target, sent)
    return np.exp(belief - np.logaddexp.reduce(belief, 1)[:, None])


def train(texts: list[str], steps: int = 300, rate: float = 0.5) -> MentionModel:
    """Learn the potentials from texts; the patterns' mentions are the labels.

    Loose mentions that resemble no pattern's mention of their text are examples of other numbers.
    """
    rows, labels = [], []
    pairs = np.ones((OTHER + 1, OTHER + 1))
    agreed, linked = 1.0, 2.0
    for text in texts:
        known = pattern_mentions(text)
        held = {key for mention in known for key in keys(text, mention)}
        loose = [m for m in loose_mentions(text, known) if held.isdisjoint(keys(text, m))]
        mentions = sorted(known + loose)
        for mention in mentions:
            rows.append(features(text, mention))
            labels.append(mention.kind)
        for one, other in zip(mentions, mentions[1:], strict=False):
            pairs[one.kind, other.kind] += 1
        for one, other in links(text, mentions):
            linked += 1
            agreed += mentions[one].kind == mentions[other].kind
    width = len(features("0", Mention(0, OTHER, 1)))
    # An example of each feature that is no personal data keeps rare forms from looking certain.
    seen = np.concatenate([np.array(rows).reshape(-1, width), np.repeat(np.eye(width), 3, 0)])
    target = np.eye(OTHER + 1)[labels + [OTHER] * 3 * width]
    form = np.zeros((width, OTHER + 1))
    for _ in range(steps):
        odds = np.exp(seen @ form)
        form -= rate * (seen.T @ (odds / odds.sum(1, keepdims=True) - target) / len(seen) + 0.001 * form)
    lift = pairs * pairs.sum() / (pairs.sum(1)[:, None] * pairs.sum(0)[None])
    return MentionModel(form, 0.5 * np.log(lift), float(np.log(agreed / (linked - agreed) * OTHER)))


def fit(docs: DataFrame, text: str = "text", sample: int = 1_000) -> MentionModel:
    """Learn from at most ``sample`` different texts with digits or an at sign, drawn by a hash of their content."""
    rows = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9]{4}|@"))
    return train(list(sample_texts(rows, sample)))


def find_personal_data(docs: DataFrame, model: MentionModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, found``: personal data in each whole text, one row for each row of ``docs``.

    ``found`` is an array of structs (start, kind, stop, by_pattern) in code points, sorted by start and then by kind;
    it is empty for null and empty texts. There is no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("stop", pa.int32()), ("by_pattern", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            rows = []
            for value in texts:
                known = pattern_mentions(value) if _ANYTHING.search(value) else []
                loose = loose_mentions(value, known) if _ANYTHING.search(value) else []
                spans = [(*mention, True) for mention in known]
                if loose:
                    mentions = sorted(known + loose)
                    for mention, chance in zip(mentions, marginals(shared.value, value, mentions), strict=True):
                        best = int(chance.argmax())
                        if mention.kind == OTHER != best and chance[best] >= SURE:
                            spans.append((mention.start, best, mention.stop, False))
                names = ("start", "kind", "stop", "by_pattern")
                rows.append([dict(zip(names, (s, KINDS[k], e, p), strict=True)) for s, k, e, p in sorted(spans)])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.list_(span))], ["id", "found"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(
        search, f"id {kind}, found array<struct<start:int,kind:string,stop:int,by_pattern:boolean>>"
    )
    return found.withColumnRenamed("id", doc_id)
