"""Removing lines that many documents share, such as menus and licence notes.

A line is compared by its key: blanks stripped at both ends and A-Z
lower-cased. How many documents hold a key is kept in levelled sorted runs.
Each batch of documents first drops the keys that a run already counts as
common, then writes the counts of its remaining keys as a new run. When a level
has ``fan_in`` runs, they are merged into one run of the next level, so a store
of n batches holds about log(n) levels and each count is rewritten as rarely.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint, ensure_checkpoint_dir
from cartwheel.llm.text import BLANKS, lower_ascii


#: So many of the most frequent common lines are looked up without a shuffle (32 bytes each).
FREQUENT = 10_000


@dataclass
class LineRuns:
    """Document counts per line key, as sorted Parquet runs under ``folder``.

    Each key also has a keeper, one of the documents that hold the line.
    ``runs`` lists (level, path); store it to continue in a later session.
    """

    spark: SparkSession
    folder: str
    min_docs: int = 10
    fan_in: int = 3
    runs: list[tuple[int, str]] = field(default_factory=list)

    def add(self, keys: DataFrame) -> None:
        """Add a batch: one row (``key``, ``doc_id``) for each document and key in it."""
        counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("keeper"))
        if self.runs:
            common = self._read(self.runs).where(F.col("n_docs") >= self.min_docs).select("key")
            counts = counts.join(common, "key", "left_anti")
        self._write(0, counts)
        level = 0
        while len(full := [run for run in self.runs if run[0] == level]) >= self.fan_in:
            self.runs = [run for run in self.runs if run[0] != level]
            level += 1
            self._write(level, self._merged(full))

    def common_keys(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents of all batches, with ``n_docs`` and ``keeper``."""
        return self._merged(self.runs).where(F.col("n_docs") >= self.min_docs)

    def _read(self, runs: list[tuple[int, str]]) -> DataFrame:
        return reduce(DataFrame.union, [self.spark.read.schema("key binary, n_docs long, keeper long").parquet(path)
                                        for _, path in runs])

    def _merged(self, runs: list[tuple[int, str]]) -> DataFrame:
        return self._read(runs).groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"), F.min("keeper").alias("keeper"))

    def _write(self, level: int, counts: DataFrame) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("key").write.parquet(path)
        self.runs.append((level, path))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    stripped = F.trim(line, F.lit(BLANKS))
    return F.when(stripped != "", F.unhex(F.md5(lower_ascii(stripped))))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, keep_one: bool = False) -> DataFrame:
    """Remove every line whose key is in at least ``min_docs`` documents.

    ``docs`` needs a unique ``doc_id`` and ``text``. Returns all its columns
    with the remaining lines as ``text``, and adds ``n_lines`` (before) and
    ``n_dropped``. Input columns of these two names are replaced.

    A null or empty text is one empty line and becomes the empty text. Blank
    lines always stay. Repeats within one document count once. The documents
    are added to the runs in ``batches`` parts. With ``keep_one``, one of the
    documents that hold a common line keeps it, so no content is lost for good.
    """
    spark = docs.sparkSession
    keyed = checkpoint(docs.select("doc_id", F.transform(_lines(F.col("text")), _key).alias("keys")))

    store = LineRuns(spark, f"{ensure_checkpoint_dir(spark)}/line-runs-{uuid.uuid4().hex}", min_docs)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    # Spark compares every pair to find the distinct ones of binary values, but not of strings.
    own_keys = F.array_distinct(F.array_compact(F.col("keys").cast("array<string>")))
    for batch in range(batches):
        store.add(keyed.where(part == batch)
                  .select("doc_id", F.explode(own_keys).alias("key")).withColumn("key", F.col("key").cast("binary")))

    held = keyed.select("doc_id", F.posexplode("keys").alias("pos", "key")).where(F.col("key").isNotNull())
    common = _with_common(held, checkpoint(store.common_keys()))
    dropped = ((common.where(F.col("doc_id") != F.col("keeper")) if keep_one else common)
               .groupBy("doc_id").agg(F.collect_list("pos").alias("_dropped")))
    # Split once: an expression inside the function below would be evaluated for every line.
    lines, gone = F.col("_lines"), F.col("_dropped")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return (docs.drop("n_lines", "n_dropped").join(dropped, "doc_id", "left")
            .withColumn("_lines", _lines(F.col("text")))
            .withColumns({
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long"),
                "text": F.when(gone.isNull(), F.coalesce("text", F.lit("")))
                         .otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))})
            .drop("_dropped", "_lines"))


def _with_common(held: DataFrame, common: DataFrame) -> DataFrame:
    """The rows of ``held`` whose ``key`` is common, with its ``keeper``.

    A line that a large share of all documents holds would send all its rows to
    one task, so the most frequent keys are broadcast and only the others' rows
    are shuffled.
    """
    frequent = F.broadcast(common.orderBy(F.desc("n_docs"), "key").limit(FREQUENT).select("key", "keeper"))
    others = common.select("key", "keeper").join(frequent, "key", "left_anti")
    return held.join(frequent, "key").unionByName(held.join(frequent, "key", "left_anti").join(others, "key"))
