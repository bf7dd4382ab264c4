import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from weft.plans import  records
from weft.sources.tables import read_table


def rounded(df):
    return sorted((*tuple(r)[:6], r["host_rank"] and round(r["host_rank"], 7)) for r in df.collect())


def test_changes_merged_one_by_one(spark, scratch):
    changes = read_table(spark, sf_dir("sf0.001"), "text_records")
    whole = records.merge_snapshot(spark, f"{scratch}/whole", changes)
    for part in range(3):
        merged = records.merge_snapshot(spark, f"{scratch}/parts", changes.where(F.pmod(F.hash("updated_at"), F.lit(3)) == part))
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
