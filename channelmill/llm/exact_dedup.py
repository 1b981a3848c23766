"""Byte-for-byte text deduplication using Structured Streaming with persistent, non-expiring state."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmill.files import HadoopPath
from channelmill.functions.columns import evaluate_once, named_struct
from channelmill.llm.bloom import BloomFilter, bloom_anti_join
from channelmill.llm.documents import text_or_empty
from channelmill.operators.skew import salted_lookup
from channelmill.session import ROCKSDB_STATE_CONFIG, clone_session
from channelmill.workspace import materialize, scratch_path, staging

_STATE_SETTINGS = {
    **ROCKSDB_STATE_CONFIG,
    # An executor may host hundreds of state stores, so share one memory budget and unload them between batches.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_LOCATOR_COLUMNS = ["file", "row"]
_LEDGER_SCHEMA = (
    "digest binary, doc_id bigint, file string, row bigint, other_text binary"
)
_BATCH_BYTES = 256 * 1024**3


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates the Parquet files in `source`. Existing files must not be modified or deleted.

    State is stored in RocksDB under `state_dir` and never expires. For each SHA-256 digest it holds the row count and
    the id and locator (file and row) of both the first-seen row and the retained row, but never the text. When a row
    matches a known digest, both texts are fetched by locator and compared in full, so a hash collision cannot drop a
    document. This also makes it safe to reduce `key_bytes`.

    The state is a streaming aggregation, so partial aggregation reduces a hot key to one row per task. Null text is
    treated as the empty string. Exactly one row is retained per distinct text: the one with the largest id (null
    sorts lowest), with ties going to the last row in file order.
    """

    spark: SparkSession
    source: str
    schema: StructType
    state_dir: str
    id_col: str = "doc_id"
    text_col: str = "text"
    key_bytes: int = 32

    def catch_up(self, batch_bytes: int = _BATCH_BYTES) -> None:
        """Process files added since the last call in micro-batches, resuming any interrupted run."""
        session = clone_session(self.spark, _STATE_SETTINGS)
        parent_dir, _, name = self.source.rpartition("/")
        # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
        path = (
            self.source
            if HadoopPath(session, self.source).is_folder()
            else f"{parent_dir}/{{{name}}}"
        )
        read_schema = StructType([self.schema[self.id_col], self.schema[self.text_col]])
        texts = self._located(
            session.readStream.load(
                path, "parquet", read_schema, maxBytesPerTrigger=batch_bytes
            )
        )
        new_rows = self._keyed(
            texts.select(
                F.unhex(F.sha2("text", 256)).alias("digest"),
                "doc_id",
                *_LOCATOR_COLUMNS,
            )
        )
        state_updates = (
            new_rows.withColumn("seen", evaluate_once(F.current_timestamp()))
            .groupBy("key")
            .agg(
                F.min(F.struct("seen", *_LOCATOR_COLUMNS, "doc_id")).alias("first"),
                F.max(_dedup_priority()).alias("keeper"),
                F.count("*").alias("rows"),
            )
        )
        writer = new_rows.unionByName(
            state_updates, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(
            lambda batch_df, _: self._record(batch_df)
        ).trigger(availableNow=True)
        writer.start(
            checkpointLocation=f"{self.state_dir}/checkpoint"
        ).awaitTermination()

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `file` and `row` for each processed row."""
        ledger = self._ledger()
        collision_keys = materialize(
            ledger.filter(F.isnotnull("other_text")).select("key").distinct()
        )
        if ledger.isEmpty() or not collision_keys.isEmpty():
            # State is aggregated by key only, so recompute the groups from the ledger if different texts share a key.
            ledger = ledger.withColumn("key", F.struct("key", "other_text"))
            groups = ledger.groupBy("key").agg(
                F.max(_dedup_priority()).alias("keeper"), F.count("*").alias("rows")
            )
        else:
            groups = self._state()
        return salted_lookup(
            ledger.drop("other_text"), groups, "key", spread_by=_LOCATOR_COLUMNS
        ).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            F.col("rows").alias("group_size"),
            F.expr("keeper.file = file AND keeper.row = row").alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            *_LOCATOR_COLUMNS,
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows with all their columns, excluding those identified as duplicates."""
        source_df = self.spark.read.schema(self.schema).parquet(self.source)
        duplicate_locators = materialize(
            self.decisions()
            .filter("NOT kept")
            .select(F.struct(*_LOCATOR_COLUMNS).alias("locator"))
        )
        return bloom_anti_join(source_df, _row_locator(source_df), duplicate_locators)

    def _located(self, df: DataFrame) -> DataFrame:
        doc_id = df[self.id_col].cast("bigint")
        text = text_or_empty(df[self.text_col]).cast("binary")
        with_locator = df.select(
            doc_id.alias("doc_id"),
            text.alias("text"),
            _row_locator(df).alias("locator"),
        )
        return with_locator.select("doc_id", "text", "locator.*")

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("key", F.substring("digest", 1, self.key_bytes))

    def _record(self, batch_df: DataFrame) -> None:
        """Append a micro-batch to the ledger, storing a text only if it differs from the first seen for its key."""
        # Use the caller's session, since the stream's session would start Python workers that outlive it.
        with staging(self.spark) as stage:
            batch_df = stage(batch_df)
            new_rows = batch_df.filter(F.isnull("rows")).select(
                "key", "digest", "doc_id", *_LOCATOR_COLUMNS
            )
            first_seen = batch_df.filter("rows > 1").select(
                "key", "first.file", "first.row"
            )
            key_matches = salted_lookup(
                new_rows.select("key", *_LOCATOR_COLUMNS),
                first_seen.select("key"),
                "key",
            )
            rows_to_fetch = key_matches.withColumn(
                "is_first", F.lit(False)
            ).unionByName(first_seen.withColumn("is_first", F.lit(True)))
            rows_to_fetch = stage(
                rows_to_fetch.groupBy("key", *_LOCATOR_COLUMNS).agg(
                    F.max("is_first").alias("is_first")
                )
            )
            # Safe to collect: this is no larger than the source file listing, which Spark already holds.
            files = [
                row.file for row in rows_to_fetch.select("file").distinct().collect()
            ]
            source_df = self._located(
                self.spark.read.schema(self.schema).parquet(self.source)
            )
            bloom_predicate = BloomFilter.of(
                rows_to_fetch, F.xxhash64(*_LOCATOR_COLUMNS)
            ).passes(F.xxhash64(*_LOCATOR_COLUMNS))
            candidates = source_df.filter(F.col("file").isin(files)).filter(
                bloom_predicate
            )
            texts = stage(
                candidates.drop("doc_id").join(rows_to_fetch, _LOCATOR_COLUMNS)
            )
            originals = texts.filter("is_first").select(
                "key", F.col("text").alias("original")
            )
            text_pairs = salted_lookup(
                texts.filter("NOT is_first"),
                originals,
                "key",
                spread_by=_LOCATOR_COLUMNS,
            )
            collisions = text_pairs.filter("text != original").select(
                *_LOCATOR_COLUMNS, F.col("text").alias("other_text")
            )
            new_rows.join(collisions, _LOCATOR_COLUMNS, "left").drop(
                "key"
            ).write.parquet(f"{self.state_dir}/ledger", "append")

    def _ledger(self) -> DataFrame:
        path = f"{self.state_dir}/ledger"
        paths = [path] if HadoopPath(self.spark, path).exists() else []
        # Deduplicate on read, since a batch replayed after a restart appends its rows again.
        return self._keyed(
            self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths).distinct()
        )

    def _state(self) -> DataFrame:
        state_df = clone_session(self.spark, _STATE_SETTINGS).read.load(
            f"{self.state_dir}/checkpoint", "statestore"
        )
        entries = state_df.selectExpr(
            "key.key", "value.max AS keeper", "value.count AS rows"
        )
        path = scratch_path(self.spark, "state")
        entries.write.parquet(path)
        return self.spark.read.schema(entries.schema).parquet(path)


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row. See `ExactDeduplicator`."""
    return _run_deduplicator(docs, id_col, text_col).decisions().drop(*_LOCATOR_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep exactly one row of `docs` per distinct text. See `ExactDeduplicator` for which row is retained."""
    return _run_deduplicator(docs, id_col, text_col).kept_rows()


def _run_deduplicator(docs: DataFrame, id_col: str, text_col: str) -> ExactDeduplicator:
    spark = docs.sparkSession
    source = _ensure_parquet_source(docs)
    state_dir = scratch_path(spark, "copies")
    deduplicator = ExactDeduplicator(
        spark, source, docs.schema, state_dir, id_col, text_col
    )
    deduplicator.catch_up()
    return deduplicator


def _ensure_parquet_source(docs: DataFrame) -> str:
    """Return the source path if `docs` is a plain scan of one Parquet file or flat directory, else write a copy."""
    spark = docs.sparkSession
    files = [unquote(file) for file in docs.inputFiles()]
    paths = (
        set(files) if len(files) == 1 else {file.rpartition("/")[0] for file in files}
    )
    if len(paths) == 1 and not set(path := paths.pop()) & set("*?[]{}\\,"):
        for path_variant in (
            path,
            path.replace("file://", "file:", 1),
            path.removeprefix("file://"),
        ):
            if docs.sameSemantics(spark.read.schema(docs.schema).parquet(path_variant)):
                return path
    path = scratch_path(spark, "documents")
    docs.write.parquet(path)
    return path


def _row_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return named_struct(file=metadata["file_path"], row=metadata["row_index"])


def _dedup_priority() -> Column:
    """Return the sort key for ranking duplicates. The row with the highest value is retained."""
    return F.struct("doc_id", *_LOCATOR_COLUMNS)
