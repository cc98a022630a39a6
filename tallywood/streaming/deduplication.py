"""Stream deduplication by record ID."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(records: DataFrame, record_id: str) -> DataFrame:
    """Deduplicate a stream on the `record_id` column.

    Duplicates can arrive arbitrarily late, so there is no watermark: seen IDs stay in Spark's state
    store, partitioned by ID. Spark would shuffle every duplicate of an ID to the same task, so each
    Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[record_id]
            yield batch.take(pc.index_in(pc.unique(ids), value_set=ids))

    return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        [record_id]
    )
