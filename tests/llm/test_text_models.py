"""Language identification, importance resampling, token counts and additive fingerprints."""

import os

import numpy as np
from tokenizers import Tokenizer

from tests.conftest import sf_dir
from weft.llm.importance_sampling import resample
from weft.llm.jobs import languages
from weft.llm.language_id import detect_language, learn_profiles
from weft.llm.multiset_hash import add_fingerprints, estimate_likeness, fingerprint, likeness
from weft.llm.token_counts import count_tokens

ODD_TEXTS = [None, "", "  \n ", "1234 !?", "Größe über alles", "x" * 200_000]
WORD_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_languages_of_held_out_documents(spark):
    found = languages(spark, sf_dir("sf0.01")).join(spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet"), "doc_id")
    right = [r["lang"] == r["lang_pred"] for r in found.where("held_out and lang is not null").collect()]
    assert len(right) > 100 and np.mean(right) > 0.97


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([(t, "en") for t in ("the cat and the dog", "this is the house")] +
                                 [(t, "de") for t in ("der Hund und die Katze", "das ist das Haus")] +
                                 [("only text", None), (None, "fr")], "text string, lang string")
    profiles = learn_profiles(docs)
    assert set(profiles) == {"en", "de"} and learn_profiles(docs.limit(0)) == {}
    odd = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, "the dog is", "der Hund ist"]], "text string")
    found = [r["f"] for r in odd.select(detect_language(odd["text"], profiles).alias("f")).collect()]
    assert [f["lang"] for f in found[:4]] == ["und"] * 4 and [f["lang"] for f in found[-2:]] == ["en", "de"]
    assert all(0 <= f["score"] <= 1 for f in found)


def test_resampling_prefers_texts_like_the_target(spark):
    docs = spark.createDataFrame([(i, "good fine nice words" if i % 2 else "bad ugly nasty junk") for i in range(200)]
                                 + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "good")], "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(1, 60, 2)] + [(None,)], "doc_id long")
    drawn = resample(docs, target, 0.4)
    ids = [r["id"] for r in drawn.collect()]
    assert len(ids) == round(0.4 * docs.count()) and ids == [r["id"] for r in resample(docs, target, 0.4).collect()]
    assert np.mean([i % 2 for i in ids if i is not None and i < 200]) > 0.9
    assert resample(docs.limit(0), target, 0.4).count() == 0 and resample(docs, target.limit(0), 0.4).count() == len(ids)


def test_token_counts_match_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(WORD_MODEL)
    texts = [*ODD_TEXTS, "Don't stop!! it's 2,000 km", "a<|endoftext|>b", "tab\tand\x1cseparator blank", "ÇA VA? é𝄞日本", "hello hello"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    for r in count_tokens(docs, WORD_MODEL).collect():
        text = texts[r["id"] % len(texts)] or ""
        assert r["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False)), text[:50]
        assert r["n_bytes"] == len(text.encode())
    assert count_tokens(docs.limit(0), WORD_MODEL).count() == 0


def test_fingerprints_of_long_repetitive_texts():
    text = "word " * 65_538
    edited = text[:len(text) // 2] + "other " * 100
    assert abs(fingerprint(text).sketch).max() == 65_536
    assert 0.7 < estimate_likeness(fingerprint(text), fingerprint(edited)) < 0.9


def test_fingerprints_add_up():
    parts = ["one two three four", "five six seven", "eight", "one two three four"]
    whole = fingerprint("\n".join(parts))
    assert fingerprint("\n".join(parts[::-1])).hex() == whole.hex()
    assert sum(map(fingerprint, parts[1:]), fingerprint(parts[0])).hex() == whole.hex()
    assert (whole - fingerprint("five six seven")).hex() == fingerprint("\n".join([parts[0], *parts[2:]])).hex()
    assert fingerprint("a\nb").hex() != fingerprint("a\nc").hex() != fingerprint("a").hex()


def test_likeness_follows_the_share_of_kept_words(spark):
    rng = np.random.default_rng(1)
    a, b = (" ".join(map(str, rng.integers(0, 10_000, 2000))) for _ in "ab")
    near = estimate_likeness(fingerprint(a), fingerprint(a[:len(a) // 2] + b[len(b) // 2:]))
    assert 0.3 < near < 0.7 and estimate_likeness(fingerprint(a), fingerprint(b)) < 0.2
    docs = add_fingerprints(spark.createDataFrame([(1, t, t) for t in ODD_TEXTS], "doc_id long, text string, other string"),
                            {"text": "x", "other": "y"})
    assert docs.columns == ["doc_id", "x", "y"]
    assert {r[0] for r in docs.select(likeness("x", "y")).collect()} == {1.0}
