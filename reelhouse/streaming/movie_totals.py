"""Movie totals kept current while feed files and metadata answers both arrive as streams.

Two queries share the work, each with keyed state of its own, so a batch costs what arrives
with it and not what came before:

1. ``start_takings`` drops records whose id was counted before and sums the rest per title and
   landing time. Ids are many, so their state is Spark's own streaming aggregation.
2. ``start_movie_totals`` brings these sums together with the answers of the lookup log. Revenue
   waits in the state of its title until the title's first answer names the movie; from then on
   it goes straight to that movie's total.

The streams may run ahead of each other in any way. Each on its own brings its rows in order of
their time (landing or request); where a batch ends makes no difference, except that a record
id's versions that landed in the very same moment must not be torn apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from .. import schemas
from ..functions import answers as A
from ..functions.text import title_key

TAKINGS = "title_key string, arrived_at timestamp, revenue decimal(38,0), records long"
TOTALS = "imdb_id string, revenue decimal(38,0), records long, waited long"
# Times inside keyed state are microseconds, so they compare as plain numbers.
HITS = "title_key string, at long, request_id long, imdb_id string"

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, which keyed processors need and which
    holds more keys than fit in memory."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def _start(rows: DataFrame, mode: str, write, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    with _keyed_state(rows.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


# Takings per title ------------------------------------------------------------------


def first_records(arrivals: DataFrame) -> DataFrame:
    """Records that count: those with date, title and revenue whose id no earlier batch held,
    one per id (landed first, then smaller file_id, larger revenue, smaller title). Those
    without id all count; they come summed per title and landing time.

    Spark stores a batch's start time in the checkpoint, so a repeated batch finds the same
    records to be new.
    """
    now, no_id = F.current_timestamp(), F.col("id").isNull()
    rows = arrivals.filter("date is not null and title is not null and revenue is not null")
    own = F.when(no_id, F.struct(title_key(F.col("title")).alias("title_key"), "arrived_at", now.alias("batch")))
    order = F.struct("arrived_at", "file_id", (-F.col("revenue")).alias("less"), "title")
    seen = rows.groupBy("id", own.alias("own")).agg(
        F.min(order).alias("first"), F.sum("revenue").alias("revenue"), F.count("*").alias("records"), F.min(now).alias("since")
    )
    return seen.filter(F.col("since") == now).select(
        title_key(F.col("first.title")).alias("title_key"),
        "first.arrived_at",
        F.when(no_id, F.col("revenue")).otherwise(-F.col("first.less")).cast("decimal(38,0)").alias("revenue"),
        F.when(no_id, F.col("records")).otherwise(1).alias("records"),
    )


def start_takings(arrivals: DataFrame, takings: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the takings of each batch of accepted records (``feed_stream.accepted_arrivals``)
    per title and landing time, as one new file under the folder ``takings``.

    A file appears there whole or not at all, so another stream can read the folder. If a
    failed batch had delivered its file already, the repeated one adds nothing.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{takings}/{batch_id}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        sums = batch.groupBy("title_key", "arrived_at").agg(F.sum("revenue").alias("revenue"), F.sum("records").alias("records"))
        if files:  # The state is only saved once the whole batch has been read.
            sums.write.format("noop").mode("overwrite").save()
        else:
            sums.coalesce(1).write.mode("append").parquet(folder)

    return _start(first_records(arrivals), "update", deliver, checkpoint, trigger)


def takings_stream(spark: SparkSession, takings: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of ``start_takings`` as a stream."""
    reader = spark.readStream.schema(TAKINGS).option("recursiveFileLookup", "true")
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(takings)


# Answers and movies -----------------------------------------------------------------


class StopRule(StatefulProcessor):
    """Passes on a worker's hits until its first quota, stop or error answer."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stopped = handle.getValueState("stopped", "seq int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        rows = list(rows)
        stops = [r.seq for r in rows if r.stops]
        if self.stopped.exists():
            stops.append(self.stopped.get()[0])
        if stops:
            self.stopped.update((min(stops),))
        for r in rows:
            if r.imdb_id is not None and (not stops or r.seq <= min(stops)):
                yield Row(title_key=r.title_key, at=r.at, request_id=r.request_id, imdb_id=r.imdb_id)


def first_hits(log: DataFrame) -> DataFrame:
    """The stream of answers that name a movie and came before their worker's stop. A row that
    was logged twice may come twice."""
    answer = A.parse_answer(F.col("body"))
    outcome = A.classify(F.col("status"), F.col("body"), answer)
    answers = log.select(
        "run_id", "worker", "seq", title_key(F.col("title")).alias("title_key"),
        F.unix_micros("requested_at").alias("at"), "request_id",
        A.is_stop(outcome).alias("stops"), F.when(outcome == A.HIT, answer["imdbID"]).alias("imdb_id"),
    ).filter("stops or imdb_id is not null")
    return answers.groupBy("run_id", "worker").transformWithState(StopRule(), HITS, "append", "none")


class TitleTakings(StatefulProcessor):
    """Holds a title's takings until an answer names its movie, then hands them on.

    The title's movie is the one of its earliest answer, ties going to the smaller request. If
    a tie comes in late, the takings move from one movie to the other.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.answer = handle.getValueState("answer", "at long, request_id long, imdb_id string")
        self.waiting = handle.getMapState("waiting", "at long", "revenue decimal(38,0), records long")
        self.counted = handle.getValueState("counted", "revenue decimal(38,0), records long, waited long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        answers, takings = [], []
        for r in rows:
            if r.imdb_id is None:
                takings.append((r.at, r.revenue, r.records))
            else:
                answers.append((r.at, r.request_id, r.imdb_id))
        known = tuple(self.answer.get()) if self.answer.exists() else None
        first = min(answers + [known] if known else answers, default=None)
        if first is None:
            for at, revenue, records in takings:
                if self.waiting.containsKey((at,)):
                    held = self.waiting.getValue((at,))
                    revenue, records = revenue + held[0], records + held[1]
                self.waiting.updateValue((at,), (revenue, records))
            return
        if known is None:
            takings += [(at[0], *held) for at, held in self.waiting.iterator()]
            self.waiting.clear()
        before = tuple(self.counted.get()) if self.counted.exists() else (Decimal(0), 0, 0)
        new = (
            sum((revenue for _, revenue, _ in takings), Decimal(0)),
            sum(records for _, _, records in takings),
            sum(records for at, _, records in takings if at < first[0]),
        )
        if first != known:
            self.answer.update(first)
        if takings:
            self.counted.update(tuple(a + b for a, b in zip(before, new)))
        if known and known[2] != first[2] and before[1]:
            yield self._change(known[2], tuple(-n for n in before))
            yield self._change(first[2], before)
        if takings:
            yield self._change(first[2], new)

    @staticmethod
    def _change(imdb_id: str, sums: tuple) -> Row:
        return Row(imdb_id=imdb_id, revenue=sums[0], records=sums[1], waited=sums[2])


def start_movie_totals(
    takings: DataFrame, log: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write how each batch of takings and answers changes the movies' totals, one row per
    movie, to ``<sink>/movie_totals``. A repeated batch replaces what it had written."""
    events = takings.select(
        "title_key", F.unix_micros("arrived_at").alias("at"), "revenue", "records",
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("imdb_id"),
    ).unionByName(first_hits(log), allowMissingColumns=True)
    changes = events.groupBy("title_key").transformWithState(TitleTakings(), TOTALS, "append", "none")

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("imdb_id").agg(*[F.sum(c).alias(c) for c in ("revenue", "records", "waited")])
        sums.write.mode("overwrite").parquet(f"{sink}/movie_totals/batch={batch_id}")

    return _start(changes, "append", write, checkpoint, trigger)


def movie_totals(spark: SparkSession, sink: str) -> DataFrame:
    """(imdb_id, total_revenue, records, waited): every movie with takings so far. waited is how
    many of its records landed before their title was first answered."""
    changes = spark.read.schema(TOTALS).parquet(f"{sink}/movie_totals/batch=*")
    return changes.groupBy("imdb_id").agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("total_revenue"),
        F.sum("records").alias("records"), F.sum("waited").alias("waited"),
    ).filter("records > 0")
