"""Secret scans that read each text once: a ledger of scanned blobs, addressed by content.

Every version of every document is named by the SHA-256 of its text, its blob. The ledger is a
Parquet table that says which rules have seen a blob and what they found. A scan reads only blobs
some rule hasn't seen, applies only these rules, and joins the ledger's findings back to all
versions that hold the blob. A rule that changes gets a new version, and so sees every blob again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import cut_lineage, path_exists


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, "AKIA[A-Z0-9]+", least=20),
    Rule("hex", 1, "[0-9a-f]{24,}"),
    Rule("private_key", 1, "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
LEDGER = "blob string, rules array<string>, spans array<struct<start:long,place:int,end:long,rule:string>>"


def _matches(text: Column, rule: Rule, place: int) -> Column:
    """Matches of a rule in order: characters before each since the last one, and its length."""
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("secret"))
    each = F.transform(found, lambda m, n: F.struct(
        F.lit(place).alias("place"), F.lit(rule.name).alias("rule"), n.alias("n"),
        F.length(m["gap"]).cast("long").alias("gap"), F.length(m["match"]).cast("long").alias("size"),
        (F.length(m["secret"]) >= rule.least).alias("valid")))
    return F.filter(each, lambda m: m["size"].isNotNull())  # what follows the last match has none


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``blob, text, rules``: where each of the named rules matches, in code points."""
    found = F.concat(*[F.when(F.array_contains("rules", r.name) & F.col("text").rlike(r.pattern),
                              _matches(F.col("text"), r, place)).otherwise(F.array())
                       for place, r in enumerate(rules)])
    rows = blobs.select("blob", "rules", found.alias("found")).select("blob", "rules", F.explode_outer("found").alias("m"))
    so_far = Window.partitionBy("blob", "m.rule").orderBy("m.n")
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(so_far)
    span = F.struct((end - F.col("m.size")).alias("start"), F.col("m.place").alias("place"), end.alias("end"),
                    F.col("m.rule").alias("rule"))
    return (rows.select("blob", "rules", F.when(F.col("m.valid"), span).alias("span"))
            .groupBy("blob").agg(F.first("rules").alias("rules"), F.sort_array(F.collect_list("span")).alias("spans")))


def update_ledger(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at path ``ledger`` hasn't seen, append it there, and return the ledger.

    The result has a row per blob with the spans that the current ``rules`` found. Copies of a text
    are scanned once. If a run breaks off, the next one scans the same blobs again.
    """
    spark, names = docs.sparkSession, [r.name for r in rules]
    every = F.array(*map(F.lit, names))
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    if path_exists(spark, ledger):
        seen = (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
                .agg(F.flatten(F.collect_set("rules")).alias("seen")))
        done = seen.where(F.size(F.array_except(every, "seen")) == 0)
        blobs = (blobs.join(done, "blob", "left_anti").dropDuplicates(["blob"]).join(seen, "blob", "left")
                 .withColumn("rules", F.array_except(every, F.coalesce("seen", F.array()))))
    else:
        blobs = blobs.dropDuplicates(["blob"]).withColumn("rules", every)
    scan_blobs(blobs, rules).write.mode("append").parquet(ledger)
    return (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                F.filter("spans", lambda s: s["rule"].isin(names)))))).alias("spans")))


def scan_versions(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the column ``spans``: what the rules found in each text, an empty array if nothing.

    A span has its ``start`` and ``end`` in code points (end exclusive), the ``place`` of its rule in
    ``rules`` and the rule's name; spans are in order of start, then place. Null texts count as
    empty. Repeated rows stay; an existing column ``spans`` is replaced.
    """
    found = cut_lineage(update_ledger(docs, ledger, text_col, rules).where(F.size("spans") > 0))
    docs = docs.drop("spans").withColumn("_blob", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return (docs.join(found.withColumnRenamed("blob", "_blob"), "_blob", "left").drop("_blob")
            .withColumn("spans", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))))


def evaluated(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_maximum(values: Column) -> Column:
    """Largest value up to each place of an array of up to 16 million, by doubling the reach of each place."""

    def reach(distance: int) -> Callable[[Column], Column]:
        return lambda known: F.transform(known, lambda x, i: F.greatest(x, F.get(known, i - distance)))

    for power in range(24):
        values = evaluated(values, reach(1 << power))
    return values


def mask(text: Column, spans: Column, label: str = "[secret]") -> Column:
    """``text`` with each of ``spans`` replaced by ``label``; overlapping spans are joined.

    The text is cut as UTF-32, in which a place is found without counting characters from the start.
    """

    def cut(wide: Column, start: Column, length: Column) -> Column:
        return F.decode(F.substring(wide, (4 * start + 1).cast("int"), (4 * length).cast("int")), "UTF-32")

    def masked(row: Column) -> Column:
        ends, wide = row["ends"], row["wide"]

        def piece(span: Column, n: Column) -> Column:
            before = F.coalesce(F.get(ends, n - 1), F.lit(0))
            kept = cut(wide, before, F.greatest(span["start"] - before, F.lit(0)))
            return F.concat(kept, F.when((span["start"] >= before) | (before == 0), label).otherwise(""))

        last = F.element_at(ends, -1)
        return F.concat(F.array_join(F.transform(spans, piece), ""), cut(wide, last, F.shiftright(F.octet_length(wide), 2) - last))

    row = F.struct(running_maximum(F.transform(spans, lambda s: s["end"])).alias("ends"), F.encode(text, "UTF-32").alias("wide"))
    return F.when(F.size(spans) > 0, evaluated(row, masked)).otherwise(text)
