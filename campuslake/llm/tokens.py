"""Token ids of whole texts from a tokenizer file, each frequent piece encoded once.

The supported tokenizers never let a token reach over a space from the left:
they split a text into words that may start with a space.  A text without
double spaces can therefore be cut before every space, and the ids of the
pieces, in order, are those of the whole text.  A single line break between
two words is a piece of its own as well.  Pieces repeat, so a task encodes
each frequent one once and looks it up afterwards; texts with double spaces go
to the tokenizer whole.  New pieces made of letters alone are encoded many at a
time as one text, whose ids are cut again where a word begins or ends.

Some vocabularies drop white space and case.  Their texts are lowered and cut at
white space of any kind by Arrow, which also finds the distinct words, so only
these are looked up one by one.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces that one task remembers, and the longest piece that it remembers.
MEMORY_PIECES = 1_000_000
MEMORY_CHARS = 40
_CHARS_AT_ONCE = 1 << 18
_WORDS_AT_ONCE = 1000
_FOLDED_CHARS_AT_ONCE = 1 << 22


# White space beside which a line break is not a token of its own.
_OTHER_SPACE = ("\n\n", " \n", "\n ", "\r", "\t", "\x0b", "\x0c", "\x85", "\xa0", "\u2028", "\u2029", "\u3000")


def _pieces(text: str) -> list[str] | None:
    """The text cut at its spaces and lone line breaks; None if it must be encoded whole.

    A leading NUL marks pieces that have no space before them.
    """
    if "  " in text or "\0" in text:
        return None
    if "\n" in text and not any(space in text for space in _OTHER_SPACE):
        text = text.replace("\n", " \0\n \0")
    return text.split(" ")


def _as_in_text(piece: str) -> str:
    """A piece, other than a text's first, as it stands in its text."""
    return piece[1:] if piece[:1] == "\0" else " " + piece


def _is_word(piece: str) -> bool:
    """Letters alone, also once composed and in lower case."""
    return piece.isalpha() and (piece.isascii() or unicodedata.normalize("NFC", piece).lower().isalpha())


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does without added special tokens."""

    chars_at_once = _CHARS_AT_ONCE

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._known: dict[str, bytes] = {}
        self._stops = dict(zip(".,;:!?", self._encode(list(".,;:!?"))))
        # A word's last token ends in "</w>" or, in vocabularies without such tokens, its first one starts with a space.
        vocabulary = self._tokenizer.get_vocab()
        self._marks_ends = any(token.endswith("</w>") for token in vocabulary)
        self._mark = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._mark[[i for token, i in vocabulary.items() if (token.endswith("</w>") if self._marks_ends else token[0] == "\u0120")]] = True

    def drops_space_and_case(self) -> bool:
        plain, other = self._encode(["a b", "A\n\t B "])
        return self._marks_ends and plain == other

    def _encode(self, texts: list[str]) -> list[bytes]:
        made = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4").tobytes() for one in made]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words of letters, each with the space before it."""
        groups = [words[at : at + _WORDS_AT_ONCE] for at in range(0, len(words), _WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._encode([" " + " ".join(group) for group in groups])):
            marks = np.flatnonzero(self._mark[np.frombuffer(ids, dtype="<u4")])
            if len(marks) == len(group):
                cuts = [0, *(4 * (marks + 1)).tolist()] if self._marks_ends else [*(4 * marks).tolist(), len(ids)]
                yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))
            else:
                yield from self._encode([" " + word for word in group])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes, four for each id; null is empty.  Works on a few texts at a time."""
        some, chars = [], 0
        for text in texts:
            some.append(text or "")
            chars += len(some[-1])
            if chars > self.chars_at_once:
                yield from self._encode_some(some)
                some, chars = [], 0
        yield from self._encode_some(some)

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        pieces = [_pieces(text) for text in texts]
        known = self._known
        # The first piece of a text has no space before it, so it is encoded apart from the others.
        rest = [p[1:] for p in pieces if p]
        new = set(filterfalse(known.__contains__, chain.from_iterable(rest)))
        # A stop after a word is a token of its own, so "word," needs the ids of "word" alone.
        stopped = [piece for piece in new if piece[-1:] in self._stops and _is_word(piece[:-1])]
        new.update([piece[:-1] for piece in stopped if piece[:-1] not in known])
        words = [piece for piece in new if _is_word(piece)]
        others = list(new.difference(words, stopped))
        full = len(known) + len(new) > MEMORY_PIECES
        known.update(zip(words, self._encode_words(words)))
        known.update(zip(others, self._encode([_as_in_text(piece) for piece in others])))
        known.update([(piece, known[piece[:-1]] + self._stops[piece[-1]]) for piece in stopped])
        firsts = self._encode([p[0] if p else text for text, p in zip(texts, pieces)])
        made = [ids + b"".join(map(known.__getitem__, p[1:])) if p else ids for p, ids in zip(pieces, firsts)]
        for piece in new:
            if full or len(piece) > MEMORY_CHARS:
                del known[piece]
        return made


# Texts with these are not lowered or cut by Arrow: what Unicode lowers to two characters, what Python
# and Arrow take for white space but tokenizers don't, and what may begin a special token.
_UNFOLDED = ("\u0130", "\x1c", "\x1d", "\x1e", "\x1f", "<|")


class FoldedEncoder(PieceEncoder):
    """A :class:`PieceEncoder` for vocabularies that drop white space and case."""

    chars_at_once = _FOLDED_CHARS_AT_ONCE

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words in lower case."""
        known = self._known
        new = [word for word in words if word not in known]
        stopped = [word for word in new if word[-1:] in self._stops and _is_word(word[:-1])]
        plain = {word for word in new if _is_word(word)}
        plain.update([word[:-1] for word in stopped if word[:-1] not in known])
        others = list(set(new).difference(plain, stopped))
        letters = list(plain)
        full = len(known) + len(new) > MEMORY_PIECES
        known.update(zip(letters, self._encode_words(letters)))
        known.update(zip(others, self._encode(others)))
        known.update([(word, known[word[:-1]] + self._stops[word[-1]]) for word in stopped])
        made = [known[word] for word in words]
        for word in chain(letters, others, stopped):
            if full or len(word) > MEMORY_CHARS:
                del known[word]
        return made

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        folded = [unicodedata.is_normalized("NFC", text) and not any(mark in text for mark in _UNFOLDED) for text in texts]
        whole = iter(self._encode([text for text, fold in zip(texts, folded) if not fold]))
        split = pc.utf8_split_whitespace(pc.utf8_lower(pa.array([text if fold else "" for text, fold in zip(texts, folded)], pa.large_string())))
        words = split.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        at = words.indices.to_numpy()
        # Each word's ids are copied from its first occurrence: where they begin there, less where they begin here.
        ends = np.cumsum(sizes[at])
        shift = (np.cumsum(sizes) - sizes)[at] - (ends - sizes[at])
        tokens = np.frombuffer(b"".join(ids), dtype="<u4")[np.repeat(shift, sizes[at]) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[split.offsets.to_numpy()].tolist()
        return [tokens[a:b].tobytes() if fold else next(whole) for fold, a, b in zip(folded, cuts, cuts[1:])]


_encoders: dict[str, PieceEncoder] = {}


def encoder(tokenizer_file: str) -> PieceEncoder:
    """This worker's encoder for a file, kept from one task to the next."""
    if tokenizer_file not in _encoders:
        made = PieceEncoder(tokenizer_file)
        _encoders[tokenizer_file] = FoldedEncoder(tokenizer_file) if made.drops_space_and_case() else made
    return _encoders[tokenizer_file]
