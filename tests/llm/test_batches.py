import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from awardlake.llm import batches


def test_map_slices_bounds_slice_size_and_keeps_all_rows(spark):
    def measure_slices(slices):
        for batch in slices:
            yield pa.record_batch(
                {"rows": [len(batch)], "held": [batch.get_total_buffer_size()]}
            )

    texts = spark.range(0, 4000, 1, 1).select(
        F.repeat(F.md5(F.col("id").cast("string")), 200).alias("text")
    )
    row_count, max_bytes = (
        batches.map_slices(texts, measure_slices, "rows long, held long")
        .agg(F.sum("rows"), F.max("held"))
        .first()
    )
    assert row_count == 4000 and max_bytes < 3 * batches.SLICE_BYTES


def test_memory_is_released_before_and_after_task(monkeypatch):
    events = []
    original_release = batches._release_memory
    monkeypatch.setattr(
        batches,
        "_release_memory",
        lambda: events.append(original_release() or "released"),
    )
    for value in batches._with_memory_release(iter(np.arange(2))):
        events.append(value)
    assert events == ["released", 0, 1, "released"]
