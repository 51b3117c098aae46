"""Arriving play files that go straight into the prepared training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recline.plans.music import append_arrived_plays, prepare_plays
from recline.streaming.jobs import finish, read_line_stream, start


def stream_prepared_plays(spark: SparkSession, landing: str, folder: str, checkpoint: str,
                          files_per_batch: int | None = None, trigger: str | None = None,
                          path: str | None = None) -> StreamingQuery:
    """Parse arriving play files, apply the folder's aliases and append them to its prepared table.

    Every job that calls ``prepare_plays`` for ``folder`` sees the plays of a
    micro-batch as soon as it is committed. Each micro-batch is one part of the
    table and is added once, however often it runs. A stream of many small
    batches leaves many parts; ``prepare_plays(refresh=True)`` joins them.
    """
    prepare_plays(spark, folder, path=path)  # the stream adds to a table that is up to date

    def publish(batch: DataFrame, epoch: int) -> None:
        append_arrived_plays(spark, folder, batch, f"{checkpoint}#{epoch}", path)

    lines = read_line_stream(spark, landing, files_per_batch)
    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return finish(start(writer, trigger), trigger)
