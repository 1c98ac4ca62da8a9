"""Encoding, token files and packing against the tokenizers library."""

import hashlib
import os
import random
import zlib
from unittest.mock import MagicMock

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratarates.llm import codec, direct_codes, packing, queries, tokens
from stratarates.llm.automaton import TokenAutomaton
from stratarates.llm.tokens import TextEncoder, library_encode, tokenizer_text

# Texts made up for the tests.
ODD = [
    "", " ", "a  b", "a   b \n c", "\n\n  x\t y", "see <|endoftext|>  there<|endoftext|>", "it's WE'LL 'd '' 1234 1,2",
    "    def f():\n        return  1\n\n\n", "日本語のテキスト 😀😀 é ΣΑΣ", "\x1c\x1d a\x1cb", "a\r\nb c \x85 d", "aaaaaaaaaaaa hahahahaha !!!!!!",
    "İ. İ,$$ x İ''", "J\u030c j\u030c. \u0958! word$$$ Word_ isn't''", "x" * 200 + ". " + "ab" * 100,
]


def _texts():
    rnd = random.Random(1)
    return ODD + ["".join(rnd.choice("abetr n\n\t's!é 0.,") for _ in range(60)) for _ in range(500)]


@pytest.fixture(scope="module")
def byte_level():
    return tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def word_level():
    return tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_automaton_and_tables_give_the_librarys_ids(byte_level, word_level):
    automaton, library = TokenAutomaton(byte_level), Tokenizer.from_str(byte_level)
    small = TextEncoder(automaton.encode, size=50)  # forgets all the time
    direct = TextEncoder(library_encode(byte_level))
    for text in _texts():
        want = _ids(library, text)
        assert automaton.encode(text) == want.tolist(), text
        assert small(text) == direct(text) == want.tobytes(), text
        assert automaton.decode(want) == text.encode()
    words, encode = Tokenizer.from_str(word_level), TextEncoder(library_encode(word_level), drop_space=True)
    for text in _texts():
        assert encode(text) == _ids(words, text).tobytes(), text


def test_transitions_are_kept_and_a_full_table_starts_anew(byte_level):
    automaton, small = TokenAutomaton(byte_level), TokenAutomaton(byte_level, most_states=10)
    texts = _texts()
    want = [automaton.encode(text) for text in texts]
    known = dict(automaton._next)
    assert [automaton.encode(text) for text in texts] == want and automaton._next == known
    for text, ids in zip(texts, want):
        assert small.encode(text) == ids, text
        assert len(small._members) <= 10
    long_word = "ab" * 50_000
    assert small.encode(long_word) == Tokenizer.from_str(byte_level).encode(long_word, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, "a b"), (3, "a b"), (None, "no id"), (40, None), (50, "word " * 9000)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "'x' AS start").repartition(3)


def test_codec_round_trip(odd_docs, byte_level):
    ids = codec.encode_column("text", byte_level)
    rows = odd_docs.select("text", codec.decode_column(ids, byte_level).alias("back"), codec.round_trip_digest("text", byte_level).alias("d"))
    for row in rows.collect():
        text = row.text or ""
        assert row.back == text
        assert row.d.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_direct_codes_read_any_position():
    rng = np.random.default_rng(1)
    for high in (1, 200, 60_000, 2**32):
        for n in (0, 1, 64, 10_007):
            ids = rng.integers(0, high, n, dtype=np.uint32)
            codes = direct_codes.DirectCodes(direct_codes.encode_ids(ids))
            places = rng.integers(0, n, 100) if n else np.arange(0)
            assert len(codes) == n and (codes.take(places) == ids[places]).all()


def test_token_files_hold_every_document_in_order(spark, odd_docs, byte_level, tmp_path):
    direct_codes.write_token_files(odd_docs, str(tmp_path / "tokens"), byte_level, 2)
    library, at = Tokenizer.from_str(byte_level), 0
    want = []
    for row in sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "")):
        ids = np.append(_ids(library, row.text), 2).astype("<u4")
        want.append((row.doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    got = direct_codes.token_checksums(spark, str(tmp_path / "tokens")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_empty_tables(spark, byte_level, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    direct_codes.write_token_files(none, str(tmp_path / "none"), byte_level, 2)
    assert direct_codes.read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert packing.pack_documents(none, byte_level, 2).count() == 0


def test_windows_are_full_and_near_equal():
    rnd = random.Random(3)
    sizes = [rnd.randint(1, 400) for _ in range(500)]
    windows = packing.pack(sizes, 4096)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(500))
    assert max(sums) <= 4096 and max(sums) - min(sums) < 100
    assert len(packing.pack([3000] * 5, 4096)) == 5  # more windows than the sum needs


def test_packing_places_every_token_once(odd_docs, word_level):
    library = Tokenizer.from_str(word_level)
    pieces = packing.pack_documents(odd_docs.where("doc_id <> 3"), word_level, 2, capacity=64).toPandas()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for doc_id, own in pieces.groupby("doc_id"):
        ids = b"".join(own.sort_values("start")["ids"])
        assert ids == np.append(_ids(library, texts[doc_id]), 2).astype("<u4").tobytes()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["length"].sum() <= 64 and own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]


def test_packed_sequences_keep_as_many_words_as_other_encoders(monkeypatch):
    """Fewer would be encoded again and again on a large vocabulary."""
    seen = []
    monkeypatch.setattr(queries, "source", lambda *_: None)
    monkeypatch.setattr(queries, "tokenizer", lambda name: name)
    monkeypatch.setattr(packing, "pack_documents", lambda *_, table_size=packing.TABLE_SIZE, **__: seen.append(table_size) or MagicMock())
    queries.packed_sequences(None, "")
    assert seen == [tokens.TABLE_SIZE]
