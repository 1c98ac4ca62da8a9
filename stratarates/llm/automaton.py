"""A byte-pair tokenizer as a deterministic automaton over tokens.

States are tokens and an arc leads from one token to another that may follow
it.  The automaton is compiled merge by merge.  It begins with the single bytes,
any of which may follow any other.  The merge of a and b into c then adds a
gadget: arcs enter c as they entered a, arcs leave c as they left b, and the
arc from a to b goes, because that pair is always merged.  After the last merge
exactly one path spells each byte string, and it is the string's tokenization.

Words come as bytes, so the arcs are spelled out byte by byte and the result is
made deterministic: a state is the token that ends at the last byte, if the word
ended there, with all arcs that are spelled in part.  A word is encoded by one
table lookup a byte, and its ids are read off the path of states.

With 50,000 tokens the full tables would have billions of entries.  The compiled
form keeps the gadgets (the two parts of every token and the number of its merge);
a transition is worked out when a text first takes it, and a full table starts anew.
"""

from __future__ import annotations

import json

import numpy as np
import regex

#: How the byte-level scheme splits a text before any merge.
PRE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_STATES = 200_000  # some 50 MB a worker


def byte_alphabet() -> dict[str, int]:
    """Printable stand-ins that vocabulary files use for the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """Encodes pre-split words and decodes ids for one vocabulary file."""

    def __init__(self, tokenizer_json: str, most_states: int = MOST_STATES):
        """``tokenizer_json`` is the content of a byte-level BPE tokenizer file."""
        spec = json.loads(tokenizer_json)
        alphabet = byte_alphabet()
        to_bytes = {text: bytes(map(alphabet.__getitem__, text)) for text in spec["model"]["vocab"]}
        self.labels = {i: to_bytes[text] for text, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: text.encode() for text, i in self.special.items()}
        self._compile(spec["model"]["vocab"], spec["model"]["merges"])
        self._most_states = most_states
        self._next: dict[int, int] = {}  # state and byte, as one number, to the next state
        self._states: dict[tuple[int, ...], int] = {}
        self._start_anew()
        self._split = regex.compile(PRE_SPLIT)
        cut = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self._cut = regex.compile(f"({cut})") if cut else None

    def _compile(self, vocab: dict[str, int], merges: list) -> None:
        """Lay out the gadget of every merge: its parts and its number."""
        self._merge_of: dict[tuple[int, int], int] = {}
        size = max(vocab.values()) + 1
        self._first, self._last = [-1] * size, [-1] * size
        self._born = [-1] * size  # single bytes are there from the start
        reached = {i for text, i in vocab.items() if len(text) == 1}
        for number, merge in enumerate(merges):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self._merge_of.setdefault((left, right), number)
            if self._born[whole] < 0 and whole not in reached and left in reached and right in reached:
                if self._follows(left, right, number):
                    self._first[whole], self._last[whole], self._born[whole] = left, right, number
                    reached.add(whole)
        self._spell(reached)

    def _spell(self, tokens: set[int]) -> None:
        """Lay the tokens' bytes out as a tree; a place is the bytes spelled so far."""
        self._places: dict[int, int] = {}  # place and byte, as one number, to the next place
        self._spelled = [-1]  # the token that a place completes
        inner = set()
        for token in tokens:
            place = 0
            for byte in self.labels[token]:
                inner.add(place)
                place = self._places.setdefault(place << 8 | byte, len(self._spelled))
                if place == len(self._spelled):
                    self._spelled.append(-1)
            self._spelled[place] = token
        self._goes_on = [place in inner for place in range(len(self._spelled))]

    def _follows(self, t: int, u: int, before: int) -> bool:
        """Whether an arc from t to u exists just before a merge.

        The younger of the two took its arcs over from one of its parts, so the
        question passes to that part, at the time of the gadget.
        """
        born, merge_of = self._born, self._merge_of
        while merge_of.get((t, u), before) >= before:
            if born[t] < 0 and born[u] < 0:
                return True
            if born[t] >= born[u]:  # arcs leave a token as they left its last part
                before = born[t]
                if t == u:
                    u = self._first[u]
                t = self._last[t]
            else:  # and enter it as they entered its first, without the merged pair
                before = born[u] + 1
                u = self._first[u]
        return False

    def _start_anew(self) -> None:
        """Forget all transitions; state 0 is the start of a word."""
        self._next.clear()
        self._states.clear()
        self._members = [(-1, 0)]  # of every state: a token and the place spelled after it, by turns
        self._states[self._members[0]] = 0

    def _transition(self, state: int, byte: int) -> int:
        """Work out where a byte leads, and enter it in the table.

        Every arc spelled in part takes the byte or ends.  Just one of those that
        are then complete exists in the automaton over tokens: its token ends here.
        """
        old, ended, members = self._members[state], -1, []
        for token, place in zip(old[::2], old[1::2]):
            place = self._places.get(place << 8 | byte)
            if place is None:
                continue
            if self._goes_on[place]:
                members += token, place
            whole = self._spelled[place]
            if ended < 0 <= whole and (token < 0 or self._follows(token, whole, len(self._merge_of) + 1)):
                ended = whole
        key = (*members, ended, 0)
        following = self._states.get(key)
        if following is None:
            if len(self._members) >= self._most_states:
                self._start_anew()
                state = -1  # its number is no longer valid
            following = self._states[key] = len(self._members)
            self._members.append(key)
        if state >= 0:
            self._next[state << 8 | byte] = following
        return following

    def encode_word(self, word: bytes) -> list[int]:
        """The only path of arcs that spells the bytes of one pre-split word."""
        known, state = self._next.get, 0
        ended = []  # the token that ends the path to each byte
        for byte in word:
            following = known(state << 8 | byte)
            state = self._transition(state, byte) if following is None else following
            ended.append(self._members[state][-2])
        path, end = [], len(word)
        while end:
            path.append(ended[end - 1])
            end -= len(self.labels[path[-1]])
        return path[::-1]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the names of special tokens stand for them."""
        out: list[int] = []
        for part in self._cut.split(text) if self._cut else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                for word in self._split.findall(part):
                    out += self.encode_word(word.encode())
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes that the arcs of a path spell."""
        return b"".join(map(self.labels.__getitem__, ids.tolist()))
