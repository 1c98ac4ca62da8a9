"""Language identification with n-gram filters that answer for all languages.

The grams of four bytes that are typical of a language go into a Bloom filter
whose every slot holds one bit per language.  Looking a gram up reads a few
slots and combines them, which gives the set of all languages that contain it.  A text's
score for a language is the number of its grams with that bit, less the share
that the filter is expected to report wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratarates.llm.tables import stored
from stratarates.llm.words import small_batches

UNKNOWN = "und"
SLOTS_LOG2 = 20
_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_LETTER = regex.compile(r"\p{L}")
_PIECE = 1 << 19
_SCANT = 10_000  # grams of a language with so few texts that each one counts
_DRAW = 1 << 40  # hashes are drawn in steps this fine
_CLASS = np.full(256, 32, dtype=np.uint32)  # everything but letters is a space
_CLASS[97:123] = np.arange(97, 123)
_CLASS[128:] = np.arange(128, 256)


class LanguageFilter(NamedTuple):
    """Languages in bit order, the slots, and how full each language's are.

    ``slots`` has a row of 64-bit words for every 64 languages.
    """

    languages: list[str]
    slots: np.ndarray
    fill: np.ndarray


def grams(text: str) -> Iterator[np.ndarray]:
    """Codes of all runs of four bytes in the lower-case text, in pieces."""
    data = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)
    for at in range(0, max(len(data) - 3, 0), _PIECE):
        codes = _CLASS[data[at : at + _PIECE + 3]]
        yield codes[:-3] << 24 | codes[1:-2] << 16 | codes[2:-1] << 8 | codes[3:]


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    wide = codes.astype(np.uint64) + np.uint64(1)
    return [(wide * np.uint64(seed)) >> np.uint64(64 - SLOTS_LOG2) for seed in _SEEDS]


def learn_languages(
    docs: DataFrame, max_docs: int = 5_000, least_count: int = 3, typical: float = 0.3
) -> LanguageFilter:
    """Build the filter from the columns text and lang.

    Of every language about ``max_docs`` distinct texts, chosen by a hash, are
    counted, so a rare language is learned as well beside a large one as alone.
    Rows without a text or a language teach nothing.  Grams seen less than
    ``least_count`` times are left out, but fewer will do for a language with
    little text.  A gram belongs to every language that uses it at least
    ``typical`` times as often as the language that uses it most, so foreign
    passages inside documents do no harm.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n_texts"))  # one row per language
    drawn = F.pmod(F.xxhash64("text"), F.lit(_DRAW)) < F.lit(_DRAW) * (max_docs / F.col("n_texts"))
    sample = known.join(F.broadcast(sizes), "lang").where(drawn).select("text", "lang").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            for lang, texts in batch.groupby("lang")["text"]:
                found = [np.unique(g, return_counts=True) for text in texts for g in grams(text)]
                if found:
                    codes, counts = (np.concatenate(part) for part in zip(*found))
                    codes, place = np.unique(codes, return_inverse=True)
                    n = np.bincount(place, weights=counts).astype(np.int64)
                    yield pd.DataFrame({"lang": lang, "gram": codes.astype(np.int64), "n": n})

    counted = stored(sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    least = F.least(F.lit(least_count), F.ceil(F.col("total") / _SCANT))
    rates = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= least).withColumn("rate", F.col("n") / F.col("total"))
    most = F.max("rate").over(W.partitionBy("gram"))
    table = rates.withColumn("most", most).where(F.col("rate") >= typical * F.col("most")).select("lang", "gram").toArrow()
    names = table["lang"].combine_chunks().dictionary_encode()
    owners, codes = names.indices.to_numpy(zero_copy_only=False), table["gram"].to_numpy()
    languages = sorted(names.dictionary.to_pylist())
    slots = np.zeros((-(-len(languages) // 64), 1 << SLOTS_LOG2), dtype=np.uint64)
    fill = np.zeros(len(languages))
    order = np.argsort(owners, kind="stable")
    ends = np.cumsum(np.bincount(owners, minlength=len(languages)))
    for lang, own in zip(names.dictionary.to_pylist(), np.split(codes[order], ends[:-1])):
        number = languages.index(lang)
        word, bit = slots[number // 64], np.uint64(number % 64)
        for places in _slots(own):
            word[places] |= np.uint64(1) << bit
        fill[number] = np.mean(word >> bit & np.uint64(1))
    return LanguageFilter(languages, slots, fill)


def identify(text: str | None, model: LanguageFilter) -> tuple[str, float]:
    """The language whose filter has most of the text's grams, and their share."""
    if not text or not model.languages or not _LETTER.search(text):
        return UNKNOWN, 0.0
    hits, total = np.zeros(len(model.languages)), 0
    for codes in grams(text):
        places = _slots(codes)
        for first, word in zip(range(0, len(hits), 64), model.slots):
            a, b, c = (word[p] for p in places)
            found = a & b & c
            own = hits[first : first + 64]
            own += [np.count_nonzero(found & np.uint64(1 << bit)) for bit in range(len(own))]
        total += len(codes)
    wrong = model.fill ** len(_SEEDS)
    share = np.clip((hits / max(total, 1) - wrong) / (1 - wrong), 0, 1)
    best = int(share.argmax())
    return model.languages[best], float(share[best])


def language_column(text: Column | str, model: LanguageFilter) -> Column:
    """Struct of ``lang_pred`` and ``score``, 0 to 1.

    A text that is null or has no letter is ``und`` with score 0.  On a tie
    the language that sorts first wins.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t, model) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
