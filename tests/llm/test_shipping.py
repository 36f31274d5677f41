from __future__ import annotations

import pyarrow as pa

from arrears.llm.shipping import BATCH_BYTES, BATCH_BYTES_CONF_KEY, prepare_workers
from tests.conditions import settings


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    prepare_workers(spark)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 50000) AS text"
    )
    batch_sizes = [
        row.size
        for row in texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert sum(batch_sizes) >= 200 * 50_000 and max(batch_sizes) < 2 * BATCH_BYTES


def test_preserves_user_configured_batch_size(spark):
    with settings(spark, {BATCH_BYTES_CONF_KEY: "5000000"}):
        prepare_workers(spark)
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "5000000"
