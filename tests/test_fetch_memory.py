"""Fetch tasks limit how much request and response data they hold in memory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from aeromart.sources.fetch import fetch_documents


def test_large_requests_are_not_all_held_in_memory(spark):
    class Attachment(str):
        alive = 0

        def __del__(self):
            Attachment.alive -= 1

    def count_live_attachments(request):
        request["attached"] = Attachment(request["attached"])
        Attachment.alive += 1
        return f"[{Attachment.alive}]"

    # Synthetic requests with an attachment that is not needed in the response.
    requests_df = (
        spark.range(400).toDF("document_id").withColumn("attached", F.lit("x"))
    )
    responses = fetch_documents(requests_df, count_live_attachments).collect()
    assert sorted(response.document_id for response in responses) == list(range(400))
    assert {response.body for response in responses} <= {"[1]", "[2]"}


def test_large_responses_are_emitted_in_small_batches(spark):
    def make_large_document(request):
        return f'"{"x" * 2**20}"'

    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"documents": [batch.num_rows]})

    request_count = 12 * spark.sparkContext.defaultParallelism
    responses_df = fetch_documents(
        spark.range(request_count).toDF("document_id"), make_large_document
    )
    batch_sizes = [
        size
        for (size,) in responses_df.mapInArrow(
            get_batch_sizes, "documents long"
        ).collect()
    ]
    assert sum(batch_sizes) == request_count and max(batch_sizes) <= 5
