"""Streaming from an inbox: a landing folder into which each arrival is moved as a Parquet folder."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.frames import extend
from rollbook.scratch import new_scratch_location, scratch_scope
from rollbook.session import share_with_session, clone_session
from rollbook.sources.folders import Folder
from rollbook.tables import Table

# Let each task write to this many arrival partitions at once, to avoid sorting its rows by arrival.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def read_inbox(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Stream the rows that arrive in an inbox, using the table's schema.

    Each trigger reads all new files, so an arrival moved in atomically never spans micro-batches.
    """
    return spark.readStream.schema(table.schema).parquet(f"{inbox}/*")


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed query that passes a stream's new or updated rows to ``process_batch``.

    The query triggers every ``interval``; without one, it processes the available data and stops.
    The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").foreachBatch(process_and_clean_up)
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


class Replay:
    """Replays a stored table into a new inbox, one arrival per value of an integer expression.

    Each iteration moves the next arrival into the inbox and yields a stream over the inbox.
    """

    def __init__(self, rows: DataFrame, table: Table, arrival: str):
        self._spark = rows.sparkSession
        self._table = table
        self._folder = Folder(self._spark, new_scratch_location(self._spark))
        pending_path = f"{self._folder.location}/pending"
        writer_session = clone_session(self._spark, _CONCURRENT_WRITER_CONF)
        with share_with_session(
            extend(rows, arrival=arrival), writer_session
        ) as arrivals_df:
            arrivals_df.write.partitionBy("arrival").parquet(pending_path)

    def __iter__(self) -> Iterator[DataFrame]:
        inbox = self._folder.new_child("inbox").location
        arrival_ids = (
            int(path.rpartition("=")[2])
            for path in self._folder.glob("pending/arrival=*")
        )
        for arrival_id in sorted(arrival_ids):
            self._folder.move(f"pending/arrival={arrival_id}", f"inbox/{arrival_id}")
            yield read_inbox(self._spark, inbox, self._table)
