"""Starting streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def start(writer, trigger: str | None = "available_now"):
    """Run a stream over what is there, and wait for it; or, with a processing time such as '1 minute', until it is stopped."""
    if trigger in (None, "available_now"):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


def each_batch(stream: DataFrame, folder: str, step: Callable[[DataFrame], None], trigger: str | None = "available_now"):
    """Call ``step`` with every micro-batch; progress is kept under ``folder``."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: step(batch))
    return start(writer.option("checkpointLocation", f"{folder}/checkpoint"), trigger)
