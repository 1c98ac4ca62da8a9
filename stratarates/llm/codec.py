"""Encoding and decoding documents with the token automaton."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratarates.llm.automaton import TokenAutomaton
from stratarates.llm.tokens import TextEncoder

_coders: dict[str, tuple[TokenAutomaton, TextEncoder]] = {}


def _coder(tokenizer_json: str) -> tuple[TokenAutomaton, TextEncoder]:
    """One compiled automaton per worker and vocabulary."""
    if tokenizer_json not in _coders:
        automaton = TokenAutomaton(tokenizer_json)
        _coders[tokenizer_json] = automaton, TextEncoder(automaton.encode)
    return _coders[tokenizer_json]


def encode_column(text: Column | str, tokenizer_json: str) -> Column:
    """A text's ids as binary: little-endian unsigned 32-bit integers.

    A null text has the ids of an empty one: none.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_coder(tokenizer_json)[1])

    return encode(text)


def decode_column(ids: Column | str, tokenizer_json: str) -> Column:
    """The text that ids spell; bytes that are no UTF-8 become U+FFFD."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        automaton = _coder(tokenizer_json)[0]
        return column.map(lambda ids: automaton.decode(np.frombuffer(ids or b"", "<u4")).decode("utf-8", "replace"))

    return decode(ids)


def round_trip_digest(text: Column | str, tokenizer_json: str) -> Column:
    """Encode and decode a text, and keep only the count and digests.

    Ids take more room than the text, so the digests are taken beside them
    instead of sending ids back and forth between Python and the JVM.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        automaton, encode = _coder(tokenizer_json)
        rows = []
        for text in texts:
            ids = encode(text)
            spelled = automaton.decode(np.frombuffer(ids, "<u4"))
            decoded = spelled.decode("utf-8", "replace").encode()
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
