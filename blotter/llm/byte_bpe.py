"""Byte-level BPE over whole texts, with the work per distinct word done once.

A space that stands before a non-space always begins a new word of the
tokenizer's split pattern.  A text can therefore be cut there, and each piece
(with its leading space) be encoded by itself; the results joined are those
of the whole text.  Pieces repeat, so each worker keeps what it has encoded.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Pieces that a worker remembers before it starts afresh; bounds its memory, not the texts.
REMEMBERED_PIECES = 600_000

#: The split pattern of byte-level BPE tokenizers, as their files state it.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")
_FAMILIAR = re.compile(r"[\t\n\r -~\u00a0-\u024f]*")
#: One word without white space, in characters that every Unicode version classes alike.
_SIMPLE = re.compile(r"[!-~\u00a1-\u024f]{1,64}")


def _shared(left: str, right: str) -> int:
    """How many characters two strings have in common at their start."""
    end = min(len(left), len(right))
    while left[:end] != right[:end]:
        end -= 1
    return end


def pieces(text: str) -> list[str]:
    """The text cut before each space that a non-space follows; those spaces are left out."""
    return _CUT.split(text) if _ODD_SPACE.search(text) else text.split(" ")


class ByteBpe:
    """Token ids of a text, and the number of tokens of its every prefix."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {token["content"]: token["id"] for token in stated["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        self._byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        model = stated["model"]
        self._token = {bytes(map(self._byte.__getitem__, text)): i for text, i in model["vocab"].items() if all(c in self._byte for c in text)}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._rank = {tuple(bytes(map(self._byte.__getitem__, part)) for part in merge): i for i, merge in enumerate(merges)}
        self._longest = max(map(len, self._token))
        self._adjacent: dict[tuple[bytes, bytes], bool] = {}
        self._cuts: dict[str, bytes | None] = {}
        self._known_words: dict[str, list[int]] = {}
        self._ranked = self._by_rank()

    def _by_rank(self) -> tiktoken.Encoding | None:
        """A faster encoder of the same vocabulary, where its ids follow the order of its merges."""
        ids = [self._token[left + right] for left, right in self._rank]
        if ids != list(range(256, 256 + len(ids))) or any(len(t) != 1 for t, i in self._token.items() if i < 256):
            return None
        return tiktoken.Encoding("ranked", pat_str=WORDS.pattern, mergeable_ranks={t: i for t, i in self._token.items() if t.decode(errors="replace") not in self.special}, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        if self._ranked and _FAMILIAR.fullmatch(text) and not (self._special and self._special.search(text)):
            return self._ranked.encode_to_numpy(text).astype("<u4", copy=False)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    # Counts at prefixes

    def _merged(self, word: bytes) -> list[bytes]:
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self._rank.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        known = self._adjacent.get((left, right))
        if known is None:
            if len(self._adjacent) >= REMEMBERED_PIECES:
                self._adjacent.clear()
            known = self._adjacent[left, right] = self._merged(left + right) == [left, right]
        return known

    def _word_cuts(self, word: str) -> list[int]:
        """Tokens of each prefix of one word of the split pattern.

        The encoding of a prefix ends in the one vocabulary entry that may
        follow the last token of what stands before it, so each count is an
        earlier count plus one.
        """
        if known := self._known_words.get(word):
            return list(known)
        data = word.encode()
        last, count, longest = [b""] * (len(data) + 1), [0] * (len(data) + 1), self._longest
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = data[start:end]
                if token in self._token and (not start or self._may_follow(last[start], token)):
                    last[end], count[end] = token, count[start] + 1
                    break
        if len(data) == len(word):
            return count[1:]
        ends = np.cumsum([len(c.encode()) for c in word])
        return [count[i] for i in ends]

    def _cuts_of(self, text: str) -> list[int]:
        """Tokens of each prefix of a text, by its words; the library has the last word on rare characters."""
        out: list[int] = []
        base, before, before_base = 0, "", 0
        for word in WORDS.findall(text):
            counts = self._word_cuts(word)
            total = counts[-1]
            if len(word) == 3 and word[0] == "'" and word[1:] in ("re", "ve", "ll"):
                counts[1] = 2  # a cut contraction is a quote and a letter
            out += [base + n for n in counts]
            if before.isspace() and word[0].isspace():  # cut here, the white space so far is one word
                out[-len(word)] = before_base + self._word_cuts(before + word[0])[-1]
            before, before_base = word, base
            base += total
        if not _FAMILIAR.fullmatch(text) and (len(out) != len(text) or out and out[-1] != self._count(text)):
            return [self._count(text[:end]) for end in range(1, len(text) + 1)]
        return out

    def _count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _packed_cuts(self, piece: str) -> bytes | None:
        counts = self._cuts_of(f" {piece} ")[1:]
        return bytes(counts) if max(counts) < 256 else None

    def _counted(self, words: list[str]) -> dict[str, bytes]:
        """Tokens of every prefix of simple words.  Sorted, words share prefixes; each prefix is encoded once, all in one call."""
        words, shared, before, cut = sorted(words), [], " ", []
        for word in words:
            same = _shared(before, word)
            shared.append(same)
            cut += [word[:end] for end in range(same + 1, len(word) + 1)]
            before = word
        ends = np.flatnonzero(self._ranked.encode_to_numpy("\n".join(cut) + "\n") == self._token[b"\n"])
        new = (np.diff(ends, prepend=-1) - 1).astype(np.uint8).tobytes()
        out, at, counts = {}, 0, b"\x01"  # a space alone is one token
        for word, same in zip(words, shared, strict=True):
            end = at + len(word) - same
            out[word] = counts = counts[:same] + new[at:end]
            at = end
        return out

    def learn_cuts(self, texts: list[str]) -> None:
        """Count the prefixes of the pieces of these texts that aren't known yet."""
        if len(self._cuts) > REMEMBERED_PIECES:
            self._cuts.clear()
            self._known_words.clear()
        cut = [pieces(text) for text in texts]
        new = set().union(*(c[1:] for c in cut)).difference(self._cuts)
        simple = [p for p in new if _SIMPLE.fullmatch(p)] if self._ranked else []
        if simple:
            for word, counts in self._counted([f" {p}" for p in simple]).items():
                self._cuts[word[1:]] = counts[1:] + bytes((counts[-1] + 1,))
        others = new.difference(simple)
        words = {w for p in others for w in WORDS.findall(f" {p}")}.union(*(WORDS.findall(c[0]) for c in cut)).difference(self._known_words)
        words = [w for w in words if _SIMPLE.fullmatch(w.removeprefix(" "))] if self._ranked else []
        if words:
            self._known_words |= {word: list(counts) for word, counts in self._counted(words).items()}
        for piece in others:
            self._cuts[piece] = self._packed_cuts(piece)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Token count of every prefix: entry i is that of the first i + 1 characters."""
        if not text:
            return np.empty(0, np.int32)
        if self._special and (parts := self._special.split(text))[1:]:
            return self._around_special(parts)
        first, *rest = pieces(text)
        head = np.array(self._cuts_of(first + " " * bool(rest)), np.int32)
        if not rest:
            return head
        before = int(head[-2]) if first else 0
        try:
            found = list(map(self._cuts.__getitem__, rest))
        except KeyError:
            self.learn_cuts([text])
            found = list(map(self._cuts.__getitem__, rest))
        if None not in found:
            inner = np.frombuffer(b"".join(found), np.uint8).astype(np.int32)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
        else:  # some piece has more tokens than a byte can count
            found = [self._cuts_of(f" {piece} ")[1:] for piece in rest]
            inner = np.concatenate([np.array(x, np.int32) for x in found])
            lengths = np.array([len(x) for x in found])
        totals = inner[np.cumsum(lengths) - 2]
        inner += np.repeat(np.cumsum(totals, dtype=np.int32) - totals + before, lengths)
        return np.concatenate([head, inner[:-1]])

    def _around_special(self, parts: list[str]) -> np.ndarray:
        out, base = [], 0
        for i, part in enumerate(parts):
            if i % 2:
                before = parts[i - 1]
                tail = before[before.rfind(" ") :] if before.rfind(" ") > 0 and not before[before.rfind(" ") :].isspace() else before
                start = base - (self._count(tail) if tail else 0)
                out.append(np.array([start + self._count(tail + part[:end]) for end in range(1, len(part))] + [base + 1], np.int32))
                base += 1
            elif part:
                counts = self.prefix_counts(part)
                out.append(counts + base)
                base += int(counts[-1])
        return np.concatenate(out)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each tokenizer file and worker process."""
    return ByteBpe(path)
