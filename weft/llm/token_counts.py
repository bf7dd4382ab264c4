"""Token counts of whole texts for vocabularies whose tokens never span white space.

Most words of a text are single tokens. Which vocabulary strings encode alone as one token is
proved once, by encoding them; words cut from a text are then looked up first, and only the rest
goes through the merges of the tokenizer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from weft.llm.batches import in_small_batches
from weft.llm.model_files import share_file

# Counts of words remembered in a task before it starts afresh.
MAX_REMEMBERED = 1_000_000
# Separators that Python splits words at and tokenizers don't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


class WordCounts(dict):
    """Token counts of words between white space, worked out when first asked for."""

    def __init__(self, model: bytes, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(model.decode())
        steps = json.loads(model)["pre_tokenizer"]
        patterns = [s["pattern"]["Regex"] for s in steps.get("pretokenizers", [steps])
                    if s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]]
        if len(patterns) != 1 or self._encoded("a b") != self._encoded("a") + self._encoded("b"):
            raise ValueError("this tokenizer doesn't drop white space between its pre-tokens")
        self.pre_tokens = regex.compile(patterns[0])
        self.whole, self.merged = whole, {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.as_a_whole = re.compile("|".join(map(re.escape, [*special, *NOT_SPACE])))

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def _merge(self, pre_token: str) -> int:
        if pre_token not in self.merged:
            self.merged[pre_token] = self._encoded(pre_token)
        return self.merged[pre_token]

    def __missing__(self, word: str) -> int:
        plain = self.tokenizer.normalizer.normalize_str(word)
        self[word] = n = sum(1 if p in self.whole else self._merge(p) for p in self.pre_tokens.findall(plain))
        return n

    def count(self, text: str) -> int:
        """Tokens of a text, as many as the tokenizer gives for it."""
        if self.as_a_whole.search(text):
            return self._encoded(text)
        if len(self) + len(self.merged) > MAX_REMEMBERED:
            self.clear()
            self.merged.clear()
        return sum(map(self.__getitem__, text.split()))


def whole_tokens(model: bytes) -> frozenset[str]:
    """Strings of the vocabulary that the tokenizer encodes alone as a single token."""
    tokenizer = Tokenizer.from_str(model.decode())
    end, readable = tokenizer.model.end_of_word_suffix or "", decoders.ByteLevel()
    texts = [readable.decode([t.removesuffix(end)]) for t in tokenizer.get_vocab(with_added_tokens=False)]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e) == 1)


@lru_cache(1)
def _word_counts(model: bytes, whole: frozenset[str]) -> WordCounts:
    return WordCounts(model, whole)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens`` for every row: UTF-8 bytes and tokens of the whole text.

    Null texts count as empty, with no bytes and no tokens. Strings of special tokens inside a
    text count as these tokens, which is the tokenizer's default. Repeated rows stay.
    """
    docs = in_small_batches(docs).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    model = share_file(docs.sparkSession, model_path)
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(model.value))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_counts(model.value, whole.value)
        for batch in batches:
            counts = [words.count(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    return (docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
            .mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"))
