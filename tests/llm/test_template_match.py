from weft.llm.template_match import drop_contaminated, find_benchmark_passages

ITEM = ("On Monday morning Anna bought 12 apples and 5 pears at the market, then she gave 12 of the fruits "
        "to her neighbour Boris, who lives 3 km down the road.")
DOCS = {
    "copy": f"Some text before. {ITEM} And after.",
    "lower": ITEM.lower(),
    "new values": ITEM.replace("12", "40").replace("5", "7").replace("Boris", "Karl").replace("3 km", "9 miles"),
    "values clash": ITEM.replace("12 apples", "40 apples").replace("12 of", "31 of"),
    "other": "On Tuesday evening the council met in the old town hall and spoke about the new bridge for 3 hours.",
    "none": None, "empty": "", "short": "apples and pears", "long": "word " * 30_000 + ITEM,
}


def test_finds_copies_and_new_values(spark):
    docs = spark.createDataFrame([*DOCS.items(), ("copy", DOCS["copy"]), (None, ITEM)], "id string, text string")
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, "too short"), (3, None)], "id long, text string")
    found = {r["id"]: r for r in find_benchmark_passages(docs, items).collect()}
    assert {"copy", "lower", "new values", "long", None} <= set(found) <= {*DOCS, None} - {"other", "none", "empty", "short"}
    assert found["values clash"]["n_windows"] < found["new values"]["n_windows"] if "values clash" in found else True
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert find_benchmark_passages(docs, items.limit(0)).count() == 0


def test_slots_must_agree(spark):
    item = "take 5 of the red cards and put 5 of the blue cards away"
    docs = spark.createDataFrame([(1, item.replace("5", "8")), (2, item.replace("5", "8", 1))], "id long, text string")
    items = spark.createDataFrame([(1, item)], "id long, text string")
    assert {r["id"] for r in find_benchmark_passages(docs, items).collect()} == {1}


def test_drop_keeps_clean_rows_and_columns(spark):
    docs = spark.createDataFrame([(k, t, i, "x") for i, (k, t) in enumerate(DOCS.items())] + [("copy", "clean", 9, "x")] * 2,
                                 "doc_id string, text string, id long, text_hash string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, ITEM)], "id long, text string"))
    assert kept.columns == docs.columns
    assert {"other", "none", "empty", "short"} <= {r["doc_id"] for r in kept.collect()}
    assert [r["text"] for r in kept.where("doc_id = 'copy'").collect()] == ["clean"] * 2


def found_in(spark, item, *texts):
    """Numbers of the texts that hold a passage of the item."""
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {r["id"] for r in find_benchmark_passages(docs, spark.createDataFrame([(1, item)], "id long, text string")).collect()}


def test_one_changed_slot_does_not_hide_a_copy(spark):
    item = ("take 5 of the red cards and put 3 of the blue cards away before you count all that is left on the "
            "table and tell the other players that 5 is the number of the day")
    assert found_in(spark, item, item.replace("5", "8", 1), item.replace("5", "4").replace("3", "4"), item.upper()) == {0, 1, 2}
    assert found_in(spark, "the new phone works with a 5G network in all of the towns", "the new phone works with a 5G network in all of the towns") == {0}


def test_short_and_dense_items(spark):
    for item, other in (("Who wrote the old song?", "Who wrote the new song?"), ("12 15 18 21 24 27 30 33 36", "12 15 18 21 24 27 30 33 37"),
                        ("水の沸点は何度ですか", "水の融点は何度ですか"), ("中国最长的河流是哪一条?它流经多少个省份?", "中国最长的河流是黄河吗?")):
        assert found_in(spark, item, f"Before. {item} After.", other, "") == {0}


def test_drop_keeps_texts_that_share_only_a_sentence_pattern(spark):
    short = "In 1847 the City of Boston was rebuilt"
    long = f"{short} after the great fire, and 12 of the old churches were never opened again to the people."
    docs = spark.createDataFrame([(1, "In 1990 the Museum of Texas was rebuilt"), (2, long.replace("12", "15").replace("1847", "1850")),
                                  (3, f"They say: {short}.")], "doc_id long, text string")
    for item, kept in ((short, {1}), (long, {1, 3})):
        left = drop_contaminated(docs, spark.createDataFrame([(1, item)], "id long, text string"))
        assert {r["doc_id"] for r in left.collect()} - {2} == kept
        assert item == short or left.where("doc_id = 2").count() == 0
