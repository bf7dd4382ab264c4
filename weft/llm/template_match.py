"""Benchmark decontamination that also finds questions asked again with other numbers and names.

Texts are turned into templates: numbers, names and units become typed placeholders, and all other
words are lower-cased. Windows are hashed, as template and word for word, and joined with those of the
benchmark. Slots must agree: in a matching passage, each value of the benchmark stands for one value of
the document. A passage in which they don't is cut where they change, and long pieces still count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import bounded_broadcast, cut_lineage

WINDOW = 8
# Words of a window that must not be placeholders; with fewer, unrelated sentences are alike.
LITERAL_WORDS = 5
# So many words in a row show a copy even if the slots around them disagree.
LONG_RUN = 13
# A match with other values shows a copy if it covers this share of the item and this many words are the same.
COPIED_SHARE, COPIED_WORDS = 0.5, 8
UNITS = ("mm|cm|dm|m|km|in|ft|yd|mi|miles?|inch(?:es)?|feet|foot|yards?|met(?:er|re)s?|kilomet(?:er|re)s?|"
         "mg|g|kg|lb|lbs|oz|t|grams?|kilograms?|pounds?|ounces?|tons?|ml|cl|l|lit(?:er|re)s?|gallons?|"
         "s|ms|min|h|seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|dollars?|euros?|cents?|"
         "sekunden?|minuten?|stunden?|tagen?|wochen?|jahren?|secondes?|heures?|jours?|semaines?|ans|"
         "segundos?|minutos?|horas?|días?|semanas?|años?")
# One mark before a name, another before a unit.
NAME_MARK, UNIT_MARK = "\x01", "\x02"
NAME = r"([\p{Ll}\p{N},;]\x20)(?=\p{Lu})"
UNIT = rf"(\p{{N}}\x20?)(?=(?i:{UNITS})(?![\p{{L}}\p{{N}}]))"
# Letters of scripts without blanks between words, such as Thai, Khmer, Chinese and Japanese; each is a token.
UNSPACED = (r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF"
            r"\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}")
# As such letters are less than words, a passage of an item written in them has to be longer.
UNSPACED_RUN = 24
# These letters come first in TOKEN, as a range is checked faster than a class of all letters.
LATIN = "a-zA-ZÀ-ÖØ-öø-ɏ"
TOKEN = (rf"[\x01\x02]*+(?:[{LATIN}[\p{{L}}\p{{M}}&&[^{UNSPACED}]]]++|[\p{{L}}\p{{M}}]\p{{M}}*+)"
         r"|\p{N}++(?:[.,:/]\p{N}++)*+")


def with_marks(text: Column) -> Column:
    """The text in lower case, with marks before names and units."""
    return F.lower(F.regexp_replace(F.regexp_replace(text, NAME, f"$1{NAME_MARK}"), UNIT, f"$1{UNIT_MARK}"))


def slots_and_words(marked: Column) -> Column:
    """Words and numbers of a marked text in order; names and units start with their mark."""
    return F.regexp_extract_all(marked, F.lit(TOKEN), F.lit(0))


def placeholder(token: Column) -> Column:
    """Kind of the slot that a token fills, or null for an ordinary word."""
    first = F.substring(token, 1, 1)
    return (F.when(first == UNIT_MARK, "<unit>").when(first == NAME_MARK, "<name>")
            .when((first >= "0") & (first <= "9"), "<number>"))


def plain(token: Column) -> Column:
    """A token as it is compared word for word: without marks."""
    return F.ltrim(token, F.lit(NAME_MARK + UNIT_MARK))


def word_keys(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.xxhash64(plain(t)))


def template_keys(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.xxhash64(F.coalesce(placeholder(t), t)))


def window_hash(keys: Column, length: int) -> Column:
    """Hash of the first ``length`` keys: of two halves, each hashed alike, which overlap unless it is a power of two."""
    parts, width = [F.get(keys, F.lit(i)) for i in range(length)], 1
    while 2 * width <= length:
        parts = [F.xxhash64(a, b) for a, b in zip(parts, parts[width:])]
        width *= 2
    return parts[0] if len(parts) == 1 else F.xxhash64(parts[0], parts[-1])


def add_window_hashes(texts: DataFrame, keys: str, lengths: Iterable[int]) -> DataFrame:
    """Adds ``<keys>_<length>``: the ``window_hash`` at every place, made for all places at once by doubling.

    Each width is a column of its own, built once from the one before, so the time is in proportion to
    the text. Windows that would reach beyond its end match nothing.
    """
    def joined(part: str, distance: int) -> Column:
        return F.zip_with(part, F.slice(part, F.lit(distance + 1), F.size(part)), lambda a, b: F.xxhash64(a, b))

    part, width = keys, 1
    for length in sorted(lengths):
        while 2 * width <= length:
            texts, part, width = texts.withColumn(f"{keys}_part{2 * width}", joined(part, width)), f"{keys}_part{2 * width}", 2 * width
        texts = texts.withColumn(f"{keys}_{length}", F.col(part) if width == length else joined(part, length - width))
    return texts


def windows(texts: DataFrame, size: int = WINDOW, shorter: Iterable[int] = ()) -> DataFrame:
    """Some rows for each token of a text: its place ``at`` and ``window``, a hash of the window there.

    Windows are hashed word for word, as templates, and word for word for each size in ``shorter``.
    Texts without numbers, names and units are their own templates. The outer explode keeps Spark from
    filtering on the number of windows first, which would build the keys anew.
    """
    has_slots = F.col("marked").rlike(f"[0-9{NAME_MARK}{UNIT_MARK}]")
    keyed = (texts.withColumn("marked", with_marks(F.col("text"))).withColumns({"tokens": slots_and_words(F.col("marked")), "has_slots": has_slots})
             .withColumns({"n_tokens": F.size("tokens"),
                           "words": F.when(F.col("has_slots"), word_keys(F.col("tokens"))).otherwise(F.transform("tokens", lambda t: F.xxhash64(t))),
                           "template": F.when(F.col("has_slots"), template_keys(F.col("tokens"))).otherwise(F.array().cast("array<long>"))}))
    hashed = add_window_hashes(add_window_hashes(keyed, "words", {size, *shorter}), "template", [size])
    every = F.concat(*(f"words_{length}" for length in {size, *shorter}), f"template_{size}")
    return (hashed.select(*(c for c in texts.columns if c != "text"), "n_tokens", F.posexplode_outer(every).alias("n", "window"))
            .withColumn("at", F.col("n") % F.greatest("n_tokens", F.lit(1))).drop("n", "n_tokens"))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW, literal_words: int = LITERAL_WORDS) -> DataFrame:
    """Windows of the items ``id, text``: word for word, as template, and as template of the lower-cased text.

    ``item`` tells texts of equal ``item_id`` apart; ``asked`` has the words of the window at
    ``item_at``, and ``slot`` says which of them are values. Windows with fewer than
    ``literal_words`` ordinary words are left out. An item that has no others, or is shorter than a
    window, is compared word for word as a whole. ``needed`` is how many windows a passage must share, ``usable`` how many it can.
    """
    texts = (benchmark.select(F.col("id").alias("item_id"), "text").dropna().distinct()
             .select("item_id", F.xxhash64("text").alias("item"), slots_and_words(with_marks(F.col("text"))).alias("tokens"),
                     slots_and_words(with_marks(F.lower("text"))).alias("lowered"))
             .where(F.size("tokens") > 0).withColumn("length", F.least(F.size("tokens"), F.lit(size)))
             .withColumn("unspaced", F.size(F.filter("tokens", lambda t: t.rlike(f"^[{UNSPACED}]"))) * 2 > F.size("tokens"))
             .withColumn("item_at", F.explode(F.sequence(F.lit(0), F.size("tokens") - F.col("length")))))
    cut = texts.withColumns({c: F.slice(c, F.col("item_at") + 1, F.col("length")) for c in ("tokens", "lowered")})

    def wordy(tokens: str) -> Column:
        return (F.col("length") == size) & (F.size(F.filter(tokens, lambda t: placeholder(t).isNull())) >= literal_words)

    of_item = Window.partitionBy("item_id", "item")
    tested = (cut.withColumns({"wordy": wordy("lowered"), "wordy_as_written": wordy("tokens")})
              .withColumns({"whole": ~F.max("wordy").over(of_item), "n_all": F.count("*").over(of_item),
                            "n_wordy": F.count_if("wordy").over(of_item), "n_as_written": F.count_if("wordy_as_written").over(of_item)}))
    usable = (F.when(F.col("whole"), F.col("n_all")).when(F.col("n_as_written") > 0, F.col("n_as_written"))
              .otherwise(F.col("n_wordy")))
    needed = (F.when(F.col("whole"), F.col("n_all"))
              .when(F.col("unspaced"), F.least(usable, F.lit(max(1, UNSPACED_RUN - size + 1)))).otherwise(1))

    def hashed(keys: Column) -> Column:
        return F.coalesce(*(F.when(F.col("length") == n, window_hash(keys, n)) for n in range(1, size + 1)))

    keys = F.array(F.when(F.col("wordy") | F.col("whole"), hashed(word_keys(F.col("tokens")))),
                   F.when(F.col("wordy"), hashed(template_keys(F.col("lowered")))),
                   F.when(F.col("wordy_as_written"), hashed(template_keys(F.col("tokens")))))
    return (tested.select("item_id", "item", "item_at", "length", needed.alias("needed"), usable.alias("usable"), F.transform("tokens", plain).alias("asked"),
                          F.transform("tokens", lambda t: placeholder(t).isNotNull()).alias("slot"),
                          F.explode(F.array_distinct(keys)).alias("window"))
            .where("window is not null"))


def longest_agreeing_run(hits: Column) -> Column:
    """``first`` and ``longest``: where the longest run of ``hits`` with agreeing slots starts, and its length."""

    def clash(a: Column, b: Column) -> Column:
        return (a["asked"] == b["asked"]) & (a["found"] != b["found"])

    def add(run: Column, hit: Column) -> Column:
        pairs, n = hit["pairs"], run["n"] + 1
        clashing = F.filter(run["seen"], lambda s: F.exists(pairs, lambda p: clash(p, s)))
        torn = F.exists(pairs, lambda p: F.exists(pairs, lambda q: clash(p, q)))
        start = F.greatest(run["start"], F.array_max(F.transform(clashing, lambda s: s["n"])), F.when(torn, n))
        others = F.filter(run["seen"], lambda s: ~F.exists(pairs, lambda p: (p["asked"] == s["asked"]) & (p["found"] == s["found"])))
        seen = F.concat(others, F.transform(pairs, lambda p: F.struct(p["asked"].alias("asked"), p["found"].alias("found"), n.alias("n"))))
        return F.struct(n.alias("n"), start.alias("start"), F.when(n - start > run["longest"], start).otherwise(run["first"]).alias("first"),
                        F.greatest(n - start, run["longest"]).alias("longest"), seen.alias("seen"))

    none = F.struct(*(F.lit(0).alias(c) for c in ("n", "start", "first", "longest")),
                    F.array().cast("array<struct<asked:string,found:string,n:int>>").alias("seen"))
    return F.aggregate(hits, none, add)


def passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, literal_words: int = LITERAL_WORDS) -> DataFrame:
    """``id, text_hash, item_id, n_windows, copied`` for each passage that a row of ``docs`` shares with an item.

    ``copied`` says whether the passage is enough to call the text a copy: a long run word for word,
    or a large share of the item, in which a few sentence words around other values aren't enough.
    """
    index = cut_lineage(benchmark_windows(benchmark, size, literal_words))
    shorter = [r["length"] for r in index.where(F.col("length") < size).select("length").distinct().collect()]
    texts = docs.select("id", "text", F.xxhash64("text").alias("text_hash"))
    shared = windows(texts, size, shorter).join(bounded_broadcast(index.select("window").distinct(), 200_000), "window", "left_semi")
    places = cut_lineage(shared.groupBy("id", "text_hash").agg(F.collect_set(F.struct("at", "window")).alias("places")))
    # Only the few texts that share a window are cut into words again, to see which words stand there.
    keys = bounded_broadcast(places.select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash")), 1_000_000)
    matched = (texts.join(keys, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left_semi")
               .withColumn("tokens", slots_and_words(with_marks(F.col("text")))).drop("text"))
    places = places.withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})

    def with_words(place: Column) -> Column:
        found = F.array_compact(F.array(*(plain(F.get("tokens", place["at"] + n)) for n in range(size))))
        return F.struct(place["at"].alias("at"), place["window"].alias("window"), found.alias("found"))

    hits = (matched.join(places, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")))
            .select("id", "text_hash", F.explode(F.transform("places", with_words)).alias("place")).select("id", "text_hash", "place.*")
            .join(bounded_broadcast(index, 200_000), "window").withColumn("found", F.slice("found", F.lit(1), F.col("length")))
            .withColumn("both", F.arrays_zip("asked", "found", "slot"))
            .withColumn("same", F.transform("both", lambda b, i: F.when(b["asked"] == b["found"], F.col("item_at") + i)))
            .withColumn("hit", F.struct("item_at", F.filter("both", lambda b: b["slot"]).alias("pairs"),
                                        F.array_compact("same").alias("same"), "length")))
    # An item and a shift bound the group: it holds each window of the item once.
    runs = (hits.groupBy("id", "text_hash", "item_id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.sort_array(F.collect_set("hit")).alias("hits"), *(F.first(c).alias(c) for c in ("needed", "usable")))
            .withColumn("run", longest_agreeing_run(F.col("hits"))))
    n = F.col("run.longest")
    run = F.slice("hits", F.col("run.first") + 1, n)
    literal = F.size(F.filter(run, lambda h: F.size(h["same"]) == h["length"]))
    same_words = F.size(F.array_distinct(F.flatten(F.transform(run, lambda h: h["same"]))))
    copied = ((literal > LONG_RUN - size) & (literal >= F.col("needed"))
              | (n >= COPIED_SHARE * F.col("usable")) & ((literal == n) | (same_words >= COPIED_WORDS)))
    return (runs.withColumns({"n_windows": n.cast("long"), "copied": copied})
            .where((n >= F.col("needed")) & ((n == F.size("hits")) | (n > LONG_RUN - size))))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                            literal_words: int = LITERAL_WORDS) -> DataFrame:
    """``id, text_hash, item_id, n_windows`` for each item of which a row of ``docs`` holds a passage.

    Both inputs have the columns ``id, text``; ``text_hash`` is XXH64 of the text, which tells rows
    of equal id apart. ``n_windows`` is the most windows that one passage shares with the item. Null
    and empty texts match nothing. Repeated rows give one result.
    """
    return (passages(docs, benchmark, size, literal_words)
            .groupBy("id", "text_hash", "item_id").agg(F.max("n_windows").alias("n_windows")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options: int) -> DataFrame:
    """Rows of ``docs`` that hold no copy from ``benchmark`` (``id, text``), with all their columns.

    A short passage that an item shares with unrelated texts doesn't make a copy (see ``passages``).
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = cut_lineage(passages(texts, benchmark, **options).where("copied").select("id", "text_hash").distinct())
    found = bounded_broadcast(found, 1_000_000)
    same = docs[id_col].eqNullSafe(found["id"]) & (F.xxhash64(docs[text_col]) == found["text_hash"])
    return docs.join(found, same, "left_anti")
