from newsflow.llm.membership import possibly_among


def test_filter_keeps_all_partners_and_few_others(spark):
    rows, held = (spark.range(0, 20_000, step).withColumnRenamed("id", "key") for step in (1, 2))
    kept = {row.key for row in rows.where(possibly_among(held, "key")("key")).collect()}
    assert kept >= set(range(0, 20_000, 2)) and len(kept) < 10_050
    assert rows.where(possibly_among(held.limit(0), "key")("key")).count() == 0
