"""Token ids of whole texts, encoding each distinct piece of text once a worker.

Byte-pair merges never cross white space that follows a word, so a text can be
cut there without changing its ids.  Corpora repeat their words: a table of
pieces seen before turns most of the work into lookups.  A full table makes way
for a new one and stays behind it until that is full too, so words that recur
are kept while a worker's memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from string import punctuation
from struct import pack

import regex

from stratarates.llm.automaton import byte_alphabet

TABLE_SIZE = 400_000
LONGEST_PIECE = 64  # longer pieces hardly recur and would fill the memory
#: A run of white space with the word after it, or white space at the end.
_PIECES = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")
#: Anything between words but a single space or line break.
_UNEVEN_SPACE = ["  ", " \n", "\n ", "\n\n", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n")]


class _Table(dict):
    def __init__(self, encode: Callable[[str], Sequence[int]], prefix: str, size: int):
        self.encode, self.prefix, self.size = encode, prefix, size
        self.before = {}
        self.marks = lru_cache(1 << 12)(self._ids)

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > LONGEST_PIECE:
            return self._ids(self.prefix + piece)
        ids = self.before.get(piece)
        if ids is None:
            # Vocabularies split punctuation from the letter before it.  The normal
            # form of a letter outside ASCII can end in a mark, which they don't.
            word = piece.rstrip(punctuation)
            if word != piece and word.isalpha() and word[-1].isascii():
                ids = self[word] + self.marks(piece[len(word) :])
            else:
                ids = self._ids(self.prefix + piece)
        if len(self) >= self.size:
            self.before = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        ids = self.encode(text)
        return pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Turns texts into ids, as little-endian unsigned 32-bit integers.

    ``encode`` maps a string to its ids.  With ``drop_space`` it must ignore
    white space, as word-level vocabularies do.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], drop_space: bool = False, size: int = TABLE_SIZE):
        self._plain = _Table(encode, "", size)
        self._spaced = self._plain if drop_space else _Table(encode, " ", size)
        self._drop_space = drop_space

    def __call__(self, text: str | None) -> bytes:
        """All ids of a text; a null text has those of an empty one."""
        if not text:
            return b""
        if self._drop_space:
            return b"".join(map(self._plain.__getitem__, text.replace("\n", " ").split(" ")))
        edges = text[0] in " \n" or text[-1] in " \n"
        if not edges and not any(map(text.__contains__, _UNEVEN_SPACE)):  # one separator between words
            break_ids, lines = self._plain["\n"], []
            for line in text.split("\n"):
                first, *others = line.split(" ")
                lines.append(self._plain[first] + b"".join(map(self._spaced.__getitem__, others)))
            return break_ids.join(lines)
        return b"".join(map(self._plain.__getitem__, _PIECES.findall(text)))


def library_encode(tokenizer_json: str) -> Callable[[str], Sequence[int]]:
    """``encode`` of a tokenizer file by the tokenizers library, with neither
    added special tokens nor truncation nor padding.

    A word of letters only is one unit for every byte-level vocabulary, so it
    goes straight to the library's merge model.  ASCII letters stand
    for themselves there, and lower-case ones are their own normal form.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, normalizer = tokenizer.model, tokenizer.normalizer
    stand_ins = {byte: char for char, byte in byte_alphabet().items()}

    def encode(text: str) -> list[int]:
        word = text if normalizer else text.removeprefix(" ")
        if word.isascii() and word.isalpha() and (word.islower() or not normalizer):
            return [token.id for token in model.tokenize(text.replace(" ", stand_ins[32]))]
        word = normalizer.normalize_str(text) if normalizer else text
        letters = word if normalizer else word.removeprefix(" ")
        if letters.isalpha():
            return [token.id for token in model.tokenize(word.encode().decode("latin-1").translate(stand_ins))]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


@cache
def worker_encoder(tokenizer_json: str, drop_space: bool = False, size: int = TABLE_SIZE) -> TextEncoder:
    """The library's encoder; all tasks of a worker process share its table."""
    return TextEncoder(library_encode(tokenizer_json), drop_space, size)


def tokenizer_text(path: str) -> str:
    """The content of a tokenizer file, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()
