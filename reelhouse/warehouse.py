"""Layer tables stored as parquet under one root folder, written in committed batches.

Each refresh stage writes its tables into batch folders (``<table>/batch=<id>``) and then
records the stage as done for that batch (``_stages/<id>/<stage>``). Readers see only
batches whose stage is recorded, so a write that failed half-way is invisible; redoing
the stage overwrites that batch folder, which replaces the partial output. Appends
never touch earlier batches, so a table never needs rewriting.

A stage marker also records how many rows each table gained in that batch (counted in the
written files, whose footers hold the counts) and the largest surrogate key written, so
table sizes and the next key are known without scanning the tables.

Tables can also be replaced as a whole (``replace``): their new contents are written to a
batch of their own, and one marker file makes all of them visible and hides the batches they
take the place of. Until that file exists, readers see the old tables.

The root must be a folder every executor can reach (a distributed file system or object
store in a cluster).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from . import schemas

STAGES = ["load", "lookup", "silver", "gold"]

# Tables written by each stage, in write order.
STAGE_TABLES = {
    "load": ["bronze_revenue", "ledger", "quarantine", "retracted"],
    "lookup": ["lookup_log", "bronze_metadata"],
    "silver": ["silver_revenue", "silver_movies", "silver_ratings"],
    "gold": ["dim_movie", "dim_date", "fact_daily_revenue"],
}
TABLE_STAGE = {t: s for s, ts in STAGE_TABLES.items() for t in ts}
TABLE_SCHEMAS = {**schemas.TABLES, "ledger": schemas.LEDGER, "quarantine": schemas.QUARANTINE, "lookup_log": schemas.LOOKUP_LOG, "retracted": schemas.LANDED_FILES}


REPLACEMENT = "replacement"
BATCH = "batch"


class Warehouse:
    """Parquet layer tables with batch-level commits under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._markers = self._load_markers()
        self._pending: dict[tuple[str, str], dict] = {}

    # Paths and markers ---------------------------------------------------------

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch: str) -> str:
        return f"{self.root}/{table}/batch={batch}"

    def _marker(self, batch: str, stage: str) -> str:
        return f"{self.root}/_stages/{batch}/{stage}"

    def _load_markers(self) -> dict[str, dict[str, dict]]:
        """Recorded stages per batch with their row counts, read once per warehouse."""
        markers: dict[str, dict[str, dict]] = {}
        stages = self._Path(f"{self.root}/_stages")
        if not self._fs.exists(stages):
            return markers
        for batch_dir in self._fs.listStatus(stages):
            batch = batch_dir.getPath().getName()
            for st in self._fs.listStatus(batch_dir.getPath()):
                if st.getPath().getName().startswith("_"):
                    continue
                stream = self._fs.open(st.getPath())
                try:
                    text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                        stream, "UTF-8"
                    )
                finally:
                    stream.close()
                markers.setdefault(batch, {})[st.getPath().getName()] = json.loads(text or "{}")
        return markers

    def stage_done(self, batch: str, stage: str) -> bool:
        return stage in self._markers.get(batch, {})

    def mark_stage(self, batch: str, stage: str) -> None:
        """Record that every table of ``stage`` is fully written for ``batch``, with the
        row counts observed while writing."""
        self._write_marker(batch, stage, self._pending.pop((batch, stage), {}))

    def _write_marker(self, batch: str, name: str, info: dict) -> None:
        """A marker counts once it is whole: it is written under another name first."""
        path, draft = self._Path(self._marker(batch, name)), self._Path(self._marker(batch, f"_{name}"))
        out = self._fs.create(draft, True)
        try:
            out.write(bytearray(json.dumps(info).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(draft, path):
            raise OSError(f"could not write {path}")
        self._markers.setdefault(batch, {})[name] = info

    def batches(self) -> list[str]:
        """Batch ids that have at least one recorded stage, in name order."""
        return sorted(self._markers)

    def committed_batches(self, table: str) -> dict[str, int]:
        """The batches that make up the table now, in name order, with their row counts."""
        stage, rows, hidden = TABLE_STAGE[table], {}, set()
        for batch in self.batches():
            marker = self._markers[batch]
            if stage in marker:
                rows[batch] = marker[stage].get(table, 0)
            new = marker.get(REPLACEMENT, {})
            if table in new.get("rows", {}):
                rows[batch] = new["rows"][table]
                hidden.update(new["hides"].get(table, []))
        return {batch: n for batch, n in rows.items() if batch not in hidden}

    def next_replacement(self) -> str:
        """Batch id for the next replacement; a failed one is written over."""
        return f"r{sum(REPLACEMENT in m for m in self._markers.values()) + 1:06d}"

    def replace(self, batch: str, tables: list[str], added: list[str] = ()) -> None:
        """Put what was written to ``batch`` in the place of ``tables``, and add its rows to the
        tables ``added``, all in one step."""
        written = {}
        for stage in STAGES:
            written.update(self._pending.pop((batch, stage), {}))
        info = {
            "rows": {t: written[t] for t in [*tables, *added]},
            "hides": {t: list(self.committed_batches(t)) for t in tables},
            "max_movie_key": written.get("max_movie_key", 0),
        }
        self._write_marker(batch, REPLACEMENT, info)

    # Reads and writes ----------------------------------------------------------

    def read(self, table: str, pending: list[str] = ()) -> DataFrame | None:
        """The table's committed batches plus the listed ``pending`` batches of the
        current stage; None when there are none (an empty table)."""
        stage = TABLE_STAGE[table]
        batches = [b for b, n in self.committed_batches(table).items() if n > 0]
        batches += [b for b in pending if self._pending.get((b, stage), {}).get(table, 0) > 0]
        paths = [self.batch_path(table, b) for b in dict.fromkeys(batches)]
        if not paths:
            return None
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths)

    def read_or_empty(self, table: str, pending: list[str] = ()) -> DataFrame:
        df = self.read(table, pending)
        if df is None:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[table])
        return df

    def read_batch(self, table: str, batch: str) -> DataFrame:
        """What one batch wrote to the table, visible yet or not."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.batch_path(table, batch))

    def write(self, table: str, df: DataFrame, batch: str) -> int:
        """Write one batch of rows in the table's declared schema, replacing any partial
        output an earlier failed attempt left in the same batch folder; returns the
        number of rows written. Empty batches are read as absent."""
        path = self.batch_path(table, batch)
        df.to(TABLE_SCHEMAS[table]).write.mode("overwrite").parquet(path)
        written = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
        info = self._pending.setdefault((batch, TABLE_STAGE[table]), {})
        info[table] = written.count()
        if table == "dim_movie" and info[table]:
            info["max_movie_key"] = int(written.agg(F.max("movie_key")).first()[0] or 0)
        return info[table]

    def write_batches(self, table: str, df: DataFrame) -> DataFrame:
        """Write rows of several batches in one job, each to the batch its column ``batch``
        names, replacing any partial output there; the rows as written, with that column.

        The rows are dealt by batch in shares of bounded size, so a large batch has several
        files and a small one few.
        """
        schema = StructType([*TABLE_SCHEMAS[table], StructField(BATCH, StringType())])
        df.to(schema).hint("rebalance", BATCH).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(BATCH).parquet(self.table_path(table))
        stage, counts = TABLE_STAGE[table], [F.count("*").alias("n")]
        if table == "dim_movie":
            counts.append(F.max("movie_key").alias("max_key"))
        written = self.spark.read.schema(schema).parquet(self.table_path(table))
        for row in written.groupBy(BATCH).agg(*counts).collect():
            info = self._pending.setdefault((row[BATCH], stage), {})
            info[table] = row["n"]
            if table == "dim_movie":
                info["max_movie_key"] = int(row["max_key"] or 0)
        return written

    def write_all(self, writes: list[tuple[str, DataFrame]], batch: str) -> None:
        """Write independent tables of one stage as concurrent Spark jobs (the scheduler
        shares the executors between them); the stage is recorded only after all
        succeed, so a failure in any leaves the whole stage to be redone."""
        if len(writes) == 1:
            self.write(writes[0][0], writes[0][1], batch)
            return
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            futures = [pool.submit(self.write, table, df, batch) for table, df in writes]
            for f in futures:
                f.result()

    def count(self, table: str) -> int:
        """Rows in the table, from the counts recorded with each committed batch."""
        return sum(self.committed_batches(table).values())

    def max_movie_key(self) -> int:
        """Largest surrogate key in the movie dimension, 0 when it is empty."""
        keys = [info.get("max_movie_key", 0) for m in self._markers.values() for info in m.values()]
        return max(keys, default=0)

    def next_batch_for(self, batch: str, stage: str) -> str:
        """``batch`` itself unless that stage is already done for it; then the first free
        follow-up id (``<batch>.1``, ``<batch>.2`` ...) for an extra pass."""
        if not self.stage_done(batch, stage):
            return batch
        k = 1
        while self.stage_done(f"{batch}.{k}", stage):
            k += 1
        return f"{batch}.{k}"
