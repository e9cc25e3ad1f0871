"""Source targets against repeated resharing, and the order of training."""

import pytest
from pyspark.sql import functions as F

from cardsentry.llm import mixing
from tests.llm.frames import documents, odd_rows


def reshared(sizes, total):
    """Targets by weight; what goes beyond twice a source's size is shared again until nothing does."""
    weights = {source: (5, 2, 1)[k % 3] for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, open_sources, left = {}, set(sizes), total
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] >= 2 * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_sources}
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def sized(spark):
    rows = [(i, ("a", "b", "B", "é", None)[i * i % 5], i % 23 * (40 if i == 77 else 1)) for i in range(400)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_targets_and_taken_words(spark):
    rows, table = sized(spark)
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    targets = reshared(sizes, 1.5 * sum(sizes.values()))
    mixed = mixing.mix_sources(table).collect()
    assert len(mixed) == len(rows)
    for source, target in targets.items():
        own = [row for row in mixed if row.source == source]
        assert all(row.target == pytest.approx(target) for row in own)
        assert sum(row.taken for row in own) == pytest.approx(target, abs=1)
    assert all(0 <= row.taken <= 2 * row.size for row in mixed)
    assert all(len(row.positions) == -(-row.taken // max(1, row.size)) for row in mixed)
    assert sorted(mixed, key=str) == sorted(mixing.mix_sources(table.repartition(7)).collect(), key=str)


def test_sources_follow_their_schedules(spark):
    table = spark.range(3000).selectExpr("id as doc_id", "element_at(array('a', 'b', 'c'), int(id % 3) + 1) as source", "10L as size")
    curriculum = mixing.Curriculum(weights=(1.0, 1.0, 1.0))
    taken = mixing.mix_sources(table, curriculum).select("source", F.explode("positions").alias("at"))
    early = {row.source: row.share for row in taken.groupBy("source").agg(F.avg(F.expr("int(at < 0.5)")).alias("share")).collect()}
    # The integral of each schedule up to the middle of training.
    assert early == {"a": pytest.approx(0.625, abs=0.01), "b": pytest.approx(0.5, abs=0.01), "c": pytest.approx(0.375, abs=0.01)}


def test_training_order_is_sorted_over_part_files(spark):
    mixed = mixing.mix_sources(sized(spark)[1]).withColumn("position", F.explode("positions"))
    at = [row.position for row in mixing.in_training_order(mixed).collect()]
    assert at == sorted(at)


def test_odd_and_empty_tables(spark):
    table = documents(spark, odd_rows())
    words = table.select("doc_id", "source", mixing.word_count(table.text).alias("size"), F.lit("x").alias("bucket"), F.lit(1).alias("target"))
    mixed = mixing.mix_sources(words).collect()
    assert sorted(row.size for row in mixed) == [0, 0, 0, 0, 1, 1, 1, 60, 60, 60, 60, 30_000, 30_000]
    assert {row.bucket for row in mixed} == {"x"}
    assert mixing.mix_sources(words.limit(0)).count() == 0
    assert [row.taken for row in mixing.mix_sources(words.where("size = 0")).collect()] == [0] * 4
