import pytest
from pyspark.sql import functions as F

from wattgap.llm import simhash
from wattgap.llm.sieve import split_by_keys


@pytest.mark.parametrize("most_bits", [1 << 28, 1 << 15])
def test_rows_are_split_whole_and_no_key_is_missed(spark, most_bits):
    rows = spark.range(60_000).select(F.when(F.col("id") > 5, F.col("id")).alias("a"), (F.col("id") % 7).alias("b"), F.lit("x").alias("c"))
    keys = rows.where("a % 10 = 3 or a is null").select("a", "b")
    possible, others = (part.collect() for part in split_by_keys(rows, ["a", "b"], keys, most_bits))
    assert len(possible) + len(others) == 60_000
    assert not [r for r in others if r["a"] is None or r["a"] % 10 == 3]
    assert len(others) > (50_000 if most_bits > 1 << 20 else 40_000)


def test_no_keys_and_no_rows(spark):
    rows = spark.range(5)
    assert [part.count() for part in split_by_keys(rows, ["id"], rows.where("id > 9"))] == [0, 5]
    assert [part.count() for part in split_by_keys(rows.where("id > 9"), ["id"], rows)] == [0, 0]


def test_one_row_of_each_group_stays_when_read_from_files(spark, tmp_path):
    texts = [(i, f"text number {i % 40} stands here {i % 40} times") for i in range(100)] + [(None, "no id"), (None, "no id"), (200, None)]
    spark.createDataFrame(texts, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    groups = {r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    kept = [r["doc_id"] for r in simhash.one_per_group(docs).collect()]
    assert len(kept) == len(groups) and set(kept) == groups
    doubled = docs.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    assert sorted(map(str, kept)) == sorted(str(r["doc_id"]) for r in simhash.one_per_group(doubled).collect())
