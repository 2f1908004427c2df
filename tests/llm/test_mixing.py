import pytest
from pyspark.sql import functions as F

from newsflow.llm import jobs
from newsflow.llm.mixing import in_training_order, plan_mix
from newsflow.llm.running import running_total

FLAT = [("a", 0.0, 5.0), ("a", 1.0, 5.0), ("b", 0.0, 2.0), ("b", 1.0, 2.0), (None, 0.0, 1.0), (None, 1.0, 1.0)]


def schedule(spark, rows=FLAT):
    return spark.createDataFrame(rows, "source string, at double, weight double")


def docs(spark, sizes):
    rows = [(i, source, size) for i, (source, size) in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def refill(sizes, weights, share, repeats):
    """Share by weight, stop sources at their limit and share out the excess, until none is above."""
    budget, full, target = share * sum(sizes.values()), set(), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        left = budget - sum(repeats * sizes[s] for s in full)
        target = {s: repeats * sizes[s] if s in full else left * w / sum(rest.values()) for s, w in weights.items()}
        above = {s for s in rest if target[s] > repeats * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 90, None: 100}, {"a": 100, "b": 10, None: 1}, {"a": 7, "b": 7, None: 900}])
def test_targets_and_taken_words(spark, sizes):
    rows = [(s, 1) for s, n in sizes.items() for _ in range(n)]
    plan = plan_mix(docs(spark, rows), schedule(spark), share=1.5).cache()
    expected = refill(sizes, {"a": 5, "b": 2, None: 1}, 1.5, 2)
    for row in plan.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"),
                                          F.first("source_size").alias("size")).collect():
        assert row.size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert row.taken == int(row.target + 1e-9)
    assert plan.where("taken > 2 * size or taken < 0").count() == 0


def test_positions_follow_the_schedule(spark):
    """A source that only the first half wants stands in the first half; a rising one leans to the end."""
    knots = [("a", 0.0, 2.0), ("a", 0.5, 2.0), ("b", 0.0, 0.0), ("b", 1.0, 2.0)]
    plan = plan_mix(docs(spark, [("a", 1)] * 400 + [("b", 1)] * 400), schedule(spark, knots))
    at = {r.source: r for r in plan.select("source", F.explode("positions").alias("at")).groupBy("source")
          .agg(F.min("at").alias("low"), F.max("at").alias("high"), F.avg("at").alias("mean")).collect()}
    assert at["a"].high <= 0.5 and at["a"].mean == pytest.approx(0.25, abs=0.01)
    assert at["b"].high <= 1 and at["b"].mean == pytest.approx(2 / 3, abs=0.01)


def test_training_order_repeats_documents(spark):
    rows = docs(spark, [("a", 3), ("a", 5), ("b", 4), ("c", 9)]).withColumn("positions", F.lit("mine"))
    plan = plan_mix(rows, schedule(spark), share=10)
    mixed = in_training_order(rows, plan)
    assert mixed.columns == rows.columns
    assert sorted(r.doc_id for r in mixed.collect()) == [0, 0, 1, 1, 2, 2]


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert plan_mix(empty, schedule(spark)).count() == 0
    rows = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (2, "a", None), (None, "b", 3), (4, "unknown", 8), (5, "b", 0)],
                                 "doc_id long, source string, size long")
    found = {(r.doc_id, r.taken) for r in plan_mix(rows, schedule(spark)).collect()}
    # 21 words to share by 5 to 2: source a gives 15 of 10, b gives 6 of 3
    assert found == {(1, 10), (1, 5), (2, 0), (None, 6), (4, 0), (5, 0)}


def test_running_total_of_one_large_group(spark):
    rows = spark.range(5000).select("id", F.lit("one").alias("group"), (F.col("id") % 7).alias("value"))
    found = sorted((r.before, r.value) for r in running_total(rows, "group", "value", "id", "before", slices=16).collect())
    total = 0
    for before, value in sorted(found, key=lambda r: (r[0], r[1])):
        assert before == total
        total += value


def test_job_returns_documents_in_training_order(documents, spark, work_dir):
    documents.write.parquet(f"{work_dir}/documents.parquet")
    rows = jobs.source_mix(spark, work_dir).collect()
    first = [row.positions[0] if row.positions else 2.0 for row in rows]
    assert len(rows) == documents.count() and first == sorted(first) and first[0] < 0.1
    assert list(rows[0].asDict())[:5] == ["doc_id", "size", "source_size", "target", "taken"]
