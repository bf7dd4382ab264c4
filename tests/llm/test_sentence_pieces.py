import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from weft.llm.sentence_pieces import SPACE, Codec, decode, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_chunks_give_the_tokens_of_the_whole_text(library):
    codec, rng = Codec(open(MODEL, "rb").read()), random.Random(1)
    for alphabet in ("abcdefghijklmnop", "ab", "a", "thenigrs ", "a b\n  ", "日本é𝄞 ab▁", "0123 .,"):
        for _ in range(100):
            text = "".join(rng.choices(alphabet, k=rng.randint(1, 200)))
            parts = list(codec.chunks(SPACE + text, rng.choice([17, 20, 33])))
            states = codec.cut_states([codec.transfer(*p) for p in parts])
            got = [codec.parts.encode(part[starts[i]:ends[j]])
                   for (part, starts, ends), i, j in zip(parts, states, states[1:])]
            assert sum(got, []) == library.encode(text)


def test_product_of_matrices_is_associative():
    codec = Codec(open(MODEL, "rb").read())
    a, b, c = (codec.transfer(*p) for p in list(codec.chunks(SPACE + "thererestationing" * 6, 20))[:3])
    assert codec.multiply(codec.multiply(a, b), c) == codec.multiply(a, codec.multiply(b, c))


def test_encode_and_decode(spark, library):
    texts = ["", None, "a", "hello  world\n x ", "Größe 日本𝄞", "lorem ipsum dolor " * 300, "ab" * 2000, "hello  world\n x "]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "null id", 0), (5, texts[5], 0)],
                                 "doc_id long, text string, n int")
    rows = decode(encode(docs, MODEL, chunk_chars=500), MODEL).collect()
    want = [(r["doc_id"], library.encode(r["text"] or ""), r["text"] or "") for r in docs.collect()]
    assert sorted(map(str, want)) == sorted(str((r["id"], list(r["tokens"]), r["text"])) for r in rows)
    assert encode(docs.limit(0), MODEL).count() == 0
