"""Token ids of whole texts, encoding each distinct piece of text once per task.

A byte-level BPE tokenizer first cuts a text into pre-tokens and encodes each
by itself. A space followed by a visible character always starts a new
pre-token, whatever stands before it, so a text can be cut there without
changing its ids. Natural text repeats most of these cuts, so a task remembers
their ids. A cut not seen before is taken apart further, into runs of letters, of
digits and of other characters, and the tokenizers library gets only runs that are new.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Once a task has learnt this many cuts, those that don't occur until it has learnt as many again are forgotten.
REMEMBERED = 150_000
#: Text bytes that a task encodes at a time. Texts, their cuts and their ids are all held meanwhile.
ENCODED_BYTES = 4 << 20
#: Characters of text that are cut at a time.
CUT_AT_ONCE = 1 << 20
#: Unseen cuts that are joined to one text for the library, and how many go to it in one call.
JOINED, AT_ONCE = 64, 65_536

_VISIBLE_AFTER_SPACE = re.compile(r" (?=\S)")
_WHITE_AFTER_SPACE = re.compile(r" (?:\s|\Z)")
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_PRE_TOKENS = re.compile(rf" ?(?:[{_LETTERS}]+|[0-9]+|[^\s{_LETTERS}0-9]+)|\s")
#: These have other pre-tokens: contractions, white space of several characters, some digits, and other scripts.
_OTHER_PRE_TOKENS = re.compile(r"['²³¹¼½¾]|\s\s|\s\Z|[^\x00-\xff]")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + at) for at, byte in enumerate(others)}


#: Spells bytes in these characters, and the NULs between pre-tokens as spaces, which stand for no byte.
_SPELLING = _byte_characters() | {0: " "}


def tokenizer_definition(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at ``path`` (a few megabytes at most), read once and sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids without added begin or end ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.special = [token["content"] for token in parts.get("added_tokens", [])]
        #: Other kinds of tokenizer see a text as a whole.
        self.cuttable = (
            not parts.get("normalizer")
            and before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space", True)
            and before.get("use_regex", True)
        )
        if self.cuttable:
            # For texts whose pre-tokens are known, so that only the vocabulary's merges apply.
            merging = {"pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "added_tokens": []}
            self.merges = Tokenizer.from_str(json.dumps(parts | merging | {"truncation": None, "padding": None}))
        size = self.tokenizer.get_vocab_size()
        self.vocabulary_size = size
        # In a byte-level vocabulary each character of a token stands for one byte.
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)
        self.known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text."""
        out: list[bytes] = [b""] * len(texts)
        cuts: dict[int, list[str]] = {}
        size = 0
        for at, text in enumerate(texts):
            if self.is_cuttable(text):
                cuts[at] = self.cuts(text)
                size += len(text)
            elif text:
                out[at] = self._whole(text)
            if size >= CUT_AT_ONCE or at == len(texts) - 1:
                self.learn(cuts.values())
                look_up = self.known.__getitem__
                for place, pieces in cuts.items():
                    out[place] = b"".join(map(look_up, pieces))
                cuts, size = {}, 0
        return out

    def is_cuttable(self, text: str) -> bool:
        """Whether :meth:`cuts` applies: not to empty texts, nor to those that hold a special token's string."""
        return bool(text) and self.cuttable and "\0" not in text and not any(token in text for token in self.special)

    @staticmethod
    def cuts(text: str) -> list[str]:
        """The text in parts that can be encoded one by one.

        Every part but the first stands for itself with a space before it; the
        first is marked by a leading NUL.
        """
        pieces = _VISIBLE_AFTER_SPACE.split(text) if _WHITE_AFTER_SPACE.search(text) else text.split(" ")
        pieces[0] = f"\0{pieces[0]}"
        return pieces

    def learn(self, texts: Iterable[Iterable[str]]) -> None:
        """Make sure that ``known`` holds the ids of all these cuts."""
        seen = set(chain.from_iterable(texts))
        if len(self.known) > REMEMBERED:
            self._known_before, self.known = self.known, {}
        new = seen.difference(self.known)
        again = new.intersection(self._known_before)
        self.known.update(zip(again, map(self._known_before.__getitem__, again), strict=True))
        new -= again
        rest = []
        for piece in new:
            if piece[0] == "\0":
                self.known[piece] = self._whole(piece[1:])
            else:
                rest.append(piece)
        other = list(filter(_OTHER_PRE_TOKENS.search, rest))
        self._encode_joined(other, self.tokenizer, str)
        self._encode_joined(list(set(rest).difference(other)), self.merges, _spelled)

    def _encode_joined(self, cuts: list[str], tokenizer: Tokenizer, spell: Callable[[str], str]) -> None:
        for at in range(0, len(cuts), AT_ONCE):
            pieces = cuts[at : at + AT_ONCE]
            joined = [spell(" " + " ".join(pieces[k : k + JOINED])) for k in range(0, len(pieces), JOINED)]
            found = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
            ids = np.concatenate([np.array(part.ids, "<u4") for part in found])
            # Where each part ends, found from the bytes that its tokens stand for.
            ends = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
            marks = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, "left") + 1
            data, start = ids.tobytes(), 0
            for piece, end in zip(pieces, (marks * 4).tolist(), strict=True):
                self.known[piece] = data[start:end]
                start = end

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _spelled(text: str) -> str:
    """The pre-tokens of Latin text, in the characters of the vocabulary and with spaces between them."""
    return "\0".join(_PRE_TOKENS.findall(text)).encode().decode("latin-1").translate(_SPELLING)


_encoders: dict[int, TextEncoder] = {}


def shared_encoder(definition: Broadcast) -> TextEncoder:
    """The encoder of this worker process, which keeps what it learnt for its next task."""
    text = definition.value
    key = hash(text)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(text)
    return _encoders[key]
