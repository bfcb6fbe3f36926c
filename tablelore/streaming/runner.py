"""Running a stream into an output folder, so that every micro-batch takes effect exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tablelore.sources.output import TableChange, OutputFolder


def run_stream(
    name: str,
    stream: DataFrame,
    folder: OutputFolder,
    handle: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Hand each micro-batch of new or changed rows to ``handle``, which may see one twice.

    It returns when the files that have arrived are done; with an interval ``every``, such as
    '1 minute', it keeps watching for more. Offsets and state live in the folder, so a later call
    carries on where this one stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(handle).trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", f"{folder.root}/_streams/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_stream(
    name: str,
    stream: DataFrame,
    folder: OutputFolder,
    changes_of: Callable[[DataFrame], Mapping[str, TableChange]],
    every: str | None = None,
) -> None:
    """``run_stream``, committing the changes that each micro-batch brings exactly once."""

    def commit(rows: DataFrame, batch_id: int) -> None:
        if batch_id > folder.position(name):
            folder.commit(changes_of(rows), {name: batch_id})
        else:
            # A replay after a stop. Its output is there, but reading it is what saves the state.
            rows.write.format("noop").mode("append").save()

    run_stream(name, stream, folder, commit, every)
