"""Toxicity scores from a learned lexicon of abusive terms, misspelled ones included.

Terms are words, or beginnings of words, that stand out in texts labelled as toxic. They form a trie.
Words of a text walk through it together with their Levenshtein automaton, which follows all places in
the trie that are few enough edits away. Words around a match tell abuse from quotation: each has odds,
learned from the surroundings of matches in toxic and in clean texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xxhash import xxh64_intdigest

from weft.llm.batches import in_small_batches
from weft.session import cut_lineage

# Labelled texts that a model is fitted on, at most; those with the smallest hashes are taken.
MAX_LABELLED = 20_000
# Terms and surrounding words that a model keeps, at most; those with the most evidence are taken.
MAX_TERMS, MAX_AROUND = 20_000, 20_000
SHORTEST = 4
WORD_END = "\0"
# Words before and after a match that count as its surroundings. A quotation mark is a word.
REACH = 4
WORD = re.compile(r"[^\W_](?:[^\s\"“”„«»]*[^\W_])?|[\"“”„«»]")
# Answers and automaton states that a worker remembers, at most.
REMEMBERED = 1 << 19
NO_MATCH = (None, 0)
SKETCH_BITS = 63
# A term's share of toxic texts, neighbours per toxic text, and log of how unlikely it is by chance, at least.
LEAST_SHARE, LEAST_VARIETY, LEAST_EVIDENCE = 0.5, 0.5, 12.0
# Matches in toxic and in clean texts needed to learn from their surroundings.
LEAST_MATCHES = 20
MATCHES = pa.list_(pa.struct([("term", pa.string()), ("edits", pa.int32()), ("around", pa.list_(pa.string()))]))


def allowed_edits(term: str) -> int:
    """Edits within which a word is still taken for ``term``. Beginnings of words must match as they are."""
    return min(2, len(term) // 5 - (len(term) == 5)) if term.endswith(WORD_END) else 0


class FuzzyLexicon:
    """Finds the term that a word stands for, by the fewest edits (insert, delete, replace).

    States of the automaton are sets of trie places with the edits spent to get there; they are built
    when a word first reaches them.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[str | None] = [None]
        self.spare = [0]
        for term in sorted(terms):
            node = 0
            for c in term:
                self.spare[node] = max(self.spare[node], allowed_edits(term))
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                    self.spare.append(0)
                node = self.children[node][c]
            self.terms[node], self.spare[node] = term, max(self.spare[node], allowed_edits(term))
        self.start = self.with_skips({0: 0})
        self.moves: dict[tuple, tuple] = {}
        self.known: dict[str, tuple[str | None, int]] = {}

    def with_skips(self, places: dict[int, int]) -> tuple[tuple[int, int], ...]:
        """The places of a state, and those that lie a skipped letter of a term further."""
        waiting = list(places.items())
        for node, edits in waiting:
            for c, child in self.children[node].items():
                if c != WORD_END and edits < self.spare[child] and edits + 1 < places.get(child, 3):
                    places[child] = edits + 1
                    waiting.append((child, edits + 1))
        return tuple(sorted((n, e) for n, e in places.items() if e <= self.spare[n]))

    def move(self, state: tuple[tuple[int, int], ...], letter: str) -> tuple[tuple[int, int], ...]:
        if (state, letter) in self.moves:
            return self.moves[state, letter]
        places: dict[int, int] = {}
        for node, edits in state:
            steps = [(node, edits + 1)] if letter != WORD_END else []
            steps += [(child, edits + (c != letter)) for c, child in self.children[node].items() if c == letter or WORD_END not in (c, letter)]
            for place, spent in steps:
                if spent <= self.spare[place] and spent < places.get(place, 3):
                    places[place] = spent
        if len(self.moves) >= REMEMBERED:
            self.moves.clear()
        self.moves[state, letter] = reached = self.with_skips(places)
        return reached

    def find(self, word: str) -> tuple[str | None, int]:
        """The nearest term and its distance; ``None`` and 0 if none is near enough. Ties go to the longer one."""
        state, best = self.start, None
        for letter in word + WORD_END:
            state = self.move(state, letter)
            if not state:
                break
            for node, edits in state:
                term = self.terms[node]
                if term is not None and edits <= allowed_edits(term) and (best is None or (edits, -len(term), term) < best):
                    best = (edits, -len(term), term)
        return (best[2], best[0]) if best else NO_MATCH

    def matches(self, text: str) -> list[tuple[str, int, frozenset[str]]]:
        """Each match in a text: the term, its distance and the words around."""
        text = text.lower()
        near = False
        for token in set(text.split()):
            if token not in self.known:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[token] = max((self.find(w) for w in WORD.findall(token)), key=lambda m: m[0] is not None, default=NO_MATCH)
            near = near or self.known[token][0] is not None
        if not near:
            return []
        words = WORD.findall(text)
        found = ((i, *self.find(w)) for i, w in enumerate(words))
        return [(term, edits, frozenset(words[max(0, i - REACH):i] + words[i + 1:i + 1 + REACH])) for i, term, edits in found if term is not None]


class ToxicityModel(NamedTuple):
    """Log odds of terms by their distance, log odds of words around them, and how both make a probability."""

    terms: dict[str, float]
    distances: list[float]
    around: dict[str, float]
    slope: float
    shift: float

    def strongest(self, matches: list[tuple[str, int, frozenset[str]]]) -> float:
        """Evidence of the match that speaks most for abuse; 0 without matches."""
        return max((self.terms[t] + self.distances[d] + sum(self.around.get(w, 0.0) for w in words) for t, d, words in matches), default=0.0)

    def score(self, matches: list[tuple[str, int, frozenset[str]]]) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.strongest(matches) + self.shift))))


def candidate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word and each beginning occurs.

    ``neighbours`` has a bit for each hash of the two words beside it in toxic texts.
    """
    counts: dict[str, list[int]] = {}

    def rows() -> pa.RecordBatch:
        columns = zip(*counts.values()) if counts else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                                          ["part", "toxic", "clean", "neighbours"])

    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = WORD.findall(text.lower())
            parts: dict[str, int] = {}
            for before, word, after in dict(zip(words, zip(["", *words], words, [*words[1:], ""]))).values():
                bit = 1 << xxh64_intdigest(f"{before} {after}") % SKETCH_BITS if toxic else 0
                for end in range(SHORTEST, len(word) + 2):
                    part = (word + WORD_END)[:end]
                    parts[part] = parts.get(part, 0) | bit
            for part, bits in parts.items():
                found = counts.setdefault(part, [0, 0, 0])
                found[0 if toxic else 1] += 1
                found[2] |= bits
        if len(counts) > REMEMBERED:
            yield rows()
            counts.clear()
    yield rows()


def learn_terms(labelled: DataFrame, prior: float) -> dict[str, float]:
    """Log odds of the words and beginnings of words that stand out in toxic texts.

    The evidence must exceed what chance brings about among all candidates. Copies of a text repeat a
    word among the same neighbours, so a word counts for as many texts as it has neighbours.
    """
    counts = (labelled.mapInArrow(candidate_counts, "part string, toxic long, clean long, neighbours long").groupBy("part")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("neighbours")).alias("bits")))
    # How many different neighbours set so many bits; too many to tell if nearly all are set.
    varied = F.when(F.col("bits") < SKETCH_BITS - 3, -SKETCH_BITS * F.log(1 - F.col("bits") / SKETCH_BITS)).otherwise(F.col("toxic"))
    weight = F.least(F.lit(1.0), varied / F.col("toxic"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = share * F.log(share / prior) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - prior))).otherwise(0.0)
    evidence = (F.col("toxic") + F.col("clean")) * weight * surprise
    found = (counts.where(F.col("toxic") > 0).select("part", "toxic", "clean", weight.alias("weight"), share.alias("share"), evidence.alias("evidence"))
             .where((F.col("share") >= LEAST_SHARE) & (F.col("weight") >= LEAST_VARIETY) & (F.col("evidence") >= LEAST_EVIDENCE))
             .orderBy(F.desc("evidence"), "part").limit(MAX_TERMS).collect())
    longer = Counter()
    for r in found:
        longer[r["part"][:-1]] = max(longer[r["part"][:-1]], r["toxic"])
    terms: dict[str, float] = {}
    for r in sorted(found, key=lambda r: len(r["part"])):
        part = r["part"]
        odds = math.log((r["toxic"] * r["weight"] + 0.5) / (r["clean"] * r["weight"] + 0.5)) - math.log(prior / (1 - prior))
        # A beginning adds nothing if one that is a letter longer has nearly all of its texts, or a shorter one says as much.
        shorter = max((terms[part[:n]] for n in range(SHORTEST, len(part)) if part[:n] in terms), default=0.0)
        if longer[part] < 0.9 * r["toxic"] and odds > shorter:
            terms[part] = odds
    return terms


def more_odds(toxic: float, clean: float, expected_toxic: float, expected_clean: float, weight: float) -> float:
    """Log odds of a feature beyond those expected, near 0 for rare features."""
    return math.log((toxic + weight) / (expected_toxic + weight)) - math.log((clean + weight) / (expected_clean + weight))


def fit_logistic(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and shift that turn evidence into a probability, by Newton's method over counted values."""
    design = np.stack([x, np.ones_like(x)], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (toxic - (toxic + clean) * p) - ridge * weights
        hessian = (design * ((toxic + clean) * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += np.clip(step, -2, 2)
    return float(weights[0]), float(weights[1])


def learn_model(texts: DataFrame, text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model on the labelled rows of ``texts``, at most ``max_labelled`` of them, those of the smallest hashes.

    Copies of a text with the same label count once.
    Rows with a null text or label teach nothing. If all labels are equal or none is given, there are
    no terms, and every text gets the share of toxic labels, which is near 0 without labels.
    """
    rows = in_small_batches(texts).select(F.col(text_col).alias("text"), (F.col(label_col) > 0).alias("toxic")).dropna()
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    # Only hashes are sorted; the texts stay where they are until it is known which ones are taken.
    last = rows.select("text_key", "toxic").distinct().orderBy("text_key").limit(max_labelled).agg(F.max("text_key")).first()[0]
    labelled = cut_lineage(rows.where(F.col("text_key") <= F.lit(last)).dropDuplicates(["text_key", "toxic"]))
    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(True, 0), n.get(False, 0)
    share = (n_toxic + 0.5) / (n_toxic + n_clean + 10)
    terms = learn_terms(labelled, n_toxic / (n_toxic + n_clean)) if n_toxic and n_clean else {}
    if not terms:
        return ToxicityModel({}, [0.0] * 3, {}, 0.0, math.log(share / (1 - share)))
    lexicon = FuzzyLexicon(terms)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"term": t, "edits": d, "around": sorted(w)} for t, d, w in lexicon.matches(text)] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, MATCHES)], ["toxic", "matches"])

    matched = cut_lineage(labelled.mapInArrow(match, "toxic boolean, matches array<struct<term:string,edits:int,around:array<string>>>"))
    each = matched.select("toxic", F.explode("matches").alias("m")).select("toxic", "m.*")
    counted = (F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    by_distance = {r["edits"]: (r["toxic"], r["clean"]) for r in each.groupBy("edits").agg(*counted).collect()}
    exact, clean = by_distance.get(0, (0, 0))
    share = (exact + 1) / (exact + clean + 2)
    distances = [0.0]
    for edits in (1, 2):
        n = by_distance.get(edits, (0, 0))
        distances.append(min(0.0, more_odds(*n, sum(n) * share, sum(n) * (1 - share), 1.0)))
    around = {}
    if all(sum(n) >= LEAST_MATCHES for n in zip((0, 0), *by_distance.values())):
        # What the term itself says is expected; only what goes beyond it is due to the words around.
        usual = each.groupBy("term", "edits").agg(F.avg(F.col("toxic").cast("int")).alias("usual"))
        words = (each.join(usual, ["term", "edits"]).select("toxic", "usual", F.explode("around").alias("word"))
                 .groupBy("word").agg(*counted, F.sum("usual").alias("expected")))
        for r in words.orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(MAX_AROUND).collect():
            around[r["word"]] = more_odds(r["toxic"], r["clean"], r["expected"], r["toxic"] + r["clean"] - r["expected"], 5.0)
    model = ToxicityModel(terms, distances, around, 1.0, 0.0)
    strongest = F.pandas_udf(lambda s: s.map(lambda found: round(model.strongest([(m["term"], m["edits"], m["around"]) for m in found]), 1)), "double")
    bins = matched.select("toxic", strongest("matches").alias("x")).groupBy("x").agg(*counted).toPandas()
    slope, shift = fit_logistic(*(bins[c].to_numpy(float) for c in ("x", "toxic", "clean")))
    return model._replace(slope=max(0.0, slope), shift=shift)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic. Null and empty texts get that of a text without terms."""
    lexicon = FuzzyLexicon(model.terms)

    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(lexicon.matches(t or "")))

    return F.pandas_udf(score, "double")(text)
