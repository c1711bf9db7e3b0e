"""Test helpers for inspecting the Python UDFs that Spark runs on Arrow batches."""

import tracemalloc

MB = 2**20


def capture_arrow_udfs(spark, monkeypatch) -> list:
    """Patch `mapInArrow` and return a list that captures each UDF later passed to it."""
    dataframe_cls, udfs = type(spark.range(0)), []
    original = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, udf, schema):
        udfs.append(udf)
        return original(df, udf, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return udfs


def measure_peak_memory(udf, batch) -> tuple[int, int]:
    """Run a UDF on one batch and return its output row count and peak Python memory in bytes."""
    tracemalloc.start()
    try:
        return sum(map(len, udf(iter([batch])))), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def enforce_max_batch_bytes(spark, monkeypatch, max_bytes: int) -> None:
    """Patch `mapInArrow` to fail on any input batch larger than `max_bytes`."""
    dataframe_cls = type(spark.range(0))
    original = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise ValueError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_limit(df, udf, schema):
        return original(df, lambda batches: udf(map(check_batch_size, batches)), schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_limit)
