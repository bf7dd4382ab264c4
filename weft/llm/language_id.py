"""Language identification by rank order: which n-grams a text uses most, compared with each language.

A profile lists the most frequent letter n-grams (one to three letters, word edges included) of
a language. A text's own ranking is compared with each profile by the out-of-place distance: how
far each of its n-grams stands from its place in the profile, or the profile's length if it is
missing there. The language with the smallest distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import in_small_batches

PROFILE_SIZE = 300
UNDETERMINED = "und"
# Characters counted at a time in the learning pass.
BLOCK = 1 << 18


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with 0 for everything that isn't a letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_is_letter()[codes], codes, 0).astype(np.int64)


def _ngrams(c: np.ndarray) -> np.ndarray:
    """All n-grams of one to three characters as numbers; 0 stands for a word's edge."""
    one = c[c > 0]
    two = (c[:-1] << 21 | c[1:])[(c[:-1] | c[1:]) > 0]
    inner = c[1:-1] > 0
    three = (c[:-2] << 42 | c[1:-1] << 21 | c[2:])[inner]
    return np.concatenate([one, two | 1 << 62, three])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text and how often each occurs."""
    return np.unique(_ngrams(_letters(text)), return_counts=True)


def ranking(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by the n-gram's number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profile of each language from the whole texts of ``docs``.

    Rows with a null text or language teach nothing. Counts are summed over all rows; only
    ``size`` n-grams a language reach the driver.
    """
    rows = in_small_batches(docs).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        total: dict[str, pd.Series] = {}

        def add(lang: str) -> None:
            grams, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            total[lang] = pd.Series(n, grams).add(total.get(lang, pd.Series(dtype=np.int64)), fill_value=0)

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                letters = _letters(text.as_py())
                for start in range(0, len(letters), BLOCK):
                    waiting.setdefault(lang.as_py(), []).append(_ngrams(letters[max(0, start - 2):start + BLOCK]))
                    if sum(map(len, waiting[lang.as_py()])) > 4 * BLOCK:
                        add(lang.as_py())
        for lang in list(waiting):
            add(lang)
        for lang, n in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "gram": n.index.to_numpy(np.int64),
                                              "n": n.to_numpy(np.int64)})

    counts = (rows.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # The top of each partition first, so that no task sorts all n-grams of a language.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("minus"), "gram"))), 1, size)
    split = counts.groupBy("lang", F.pmod(F.hash("gram"), F.lit(256)).alias("part")).agg(best.alias("top"))
    top = split.groupBy("lang").agg(F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, size).alias("top"))
    return {r["lang"]: np.array([g["gram"] for g in r["top"]], np.int64) for r in top.collect()}


def closest(text: str | None, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> tuple[str, float]:
    """The language whose profile is nearest to ``text``, with 1 - distance / largest distance.

    ``und`` and 0 if the text is null or has no letter, or nothing was learned. Ties go to the
    language first in the alphabet.
    """
    grams, counts = ngram_counts(text or "")
    if not len(grams) or not profiles:
        return UNDETERMINED, 0.0
    ranked = ranking(grams, counts, size)
    own = np.arange(len(ranked))
    best = (UNDETERMINED, -1.0)
    for lang in sorted(profiles):
        profile = profiles[lang]
        order = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile, ranked, sorter=order), len(profile) - 1)
        place = order[at]
        away = np.where(profile[place] == ranked, np.minimum(np.abs(place - own), size), size)
        likeness = 1.0 - float(away.sum()) / (size * len(ranked))
        if likeness > best[1]:
            best = (lang, likeness)
    return best


def detect_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct column ``lang, score`` with the prediction for each text (see ``closest``)."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([closest(t, profiles) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out(id_column: Column) -> Column:
    """True for the fifth of all ids that is kept out of learning."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))
