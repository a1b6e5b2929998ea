import pyarrow as pa

from lapledger.llm import corpus


def test_releases_memory_after_each_large_batch_and_on_task_completion(
    spark, monkeypatch
):
    df, events = spark.range(1), []
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, function, schema: function)
    monkeypatch.setattr(corpus, "release_memory", lambda: events.append("released"))
    batches = (pa.record_batch({"data": [bytes(size)]}) for size in (1, 9 << 20, 2))
    for batch in corpus.map_batches(df, iter, "data binary")(batches):
        events.append(len(batch["data"][0].as_py()))
    assert events == [1, 9 << 20, "released", 2, "released"]
