"""Output directories with atomic batch commits, so interrupted jobs can be safely rerun."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.filesystem import FileSystem

_METADATA_FILE = "_batch.json"

# Superseded data is archived in this subdirectory, which readers skip. A retention policy can be applied to it.
RETIRED_DIR = "_retired"


class BatchDirectory:
    """A directory of sequentially numbered, atomically committed batches.

    Each batch is written to a hidden staging directory with a JSON metadata file, then committed by renaming.
    Like Spark's streaming checkpoints, this requires atomic renames and a single writer at a time.
    Subdirectories use Hive-style partition names, so Spark reads the root as a table with a ``batch`` column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files = FileSystem(spark)

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        matches = (
            re.fullmatch(r"batch=(\d+)", name)
            for name in self._files.names_in(self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def path_of(self, batch_id: int) -> str:
        """Return the path of a batch."""
        return f"{self.path}/batch={batch_id:010d}"

    def note_of(self, batch_id: int) -> dict:
        """Return the metadata committed with a batch."""
        return json.loads(
            self._files.read_note(f"{self.path_of(batch_id)}/{_METADATA_FILE}")
        )

    def latest_note(self) -> dict:
        """Return the latest batch's metadata, or an empty dict if there are no batches."""
        batch_ids = self.numbers()
        return self.note_of(batch_ids[-1]) if batch_ids else {}

    @contextmanager
    def new_batch(self, **metadata: object) -> Iterator[str]:
        """Yield a staging path and commit it as the next batch if the block succeeds."""
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        yield staging_path
        self._files.write_note(f"{staging_path}/{_METADATA_FILE}", json.dumps(metadata))
        self._files.rename(
            staging_path, self.path_of(max(self.numbers(), default=-1) + 1)
        )

    def retire(self, batch_ids: Sequence[int]) -> None:
        """Archive batches by moving them to ``RETIRED_DIR``."""
        for batch_id in batch_ids:
            retired_dir = self._files.make_folder(f"{self.path}/{RETIRED_DIR}")
            self._files.rename(self.path_of(batch_id), f"{retired_dir}/{batch_id:010d}")


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path and rename it to ``<folder>/<name>`` on success, archiving any previous version."""
    fs, run_id = FileSystem(spark), uuid.uuid4().hex
    staging_path = f"{folder}/_pending-{run_id}"
    target_path = f"{folder}/{name}"
    yield staging_path
    if fs.exists(target_path):
        fs.rename(
            target_path, f"{fs.make_folder(f'{folder}/{RETIRED_DIR}')}/{name}-{run_id}"
        )
    fs.rename(staging_path, target_path)


class KeyedTable:
    """A merge-on-read Parquet table that supports upserts by key.

    Each upsert writes only the incoming rows, and reads select the latest row per key. After ``compact_after``
    upserts, the table is compacted into a base snapshot and readers skip all earlier batches. Batches older
    than the previous snapshot are then archived, keeping the directory listing bounded for long-running streams.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._compact_after = compact_after
        self._batches = BatchDirectory(spark, path)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows idempotently, creating the table if needed. ``df`` must have at most one row per key."""
        batch_ids = self._batches.numbers()
        base_id, next_id = (
            (self._batches.note_of(batch_ids[-1])["base"], batch_ids[-1] + 1)
            if batch_ids
            else (0, 0)
        )
        with self._batches.new_batch(base=base_id) as staging_path:
            df.write.parquet(staging_path)
        if next_id - base_id >= self._compact_after:
            with self._batches.new_batch(base=next_id + 1) as staging_path:
                self.read().write.parquet(staging_path)
            self._batches.retire(
                [batch_id for batch_id in batch_ids if batch_id < base_id]
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        batch_ids = self._batches.numbers()
        if not batch_ids:
            raise FileNotFoundError(f"No table has been stored in {self._batches.path}")
        base_id = self._batches.note_of(batch_ids[-1])["base"]
        df = self._spark.read.parquet(
            *[self._batches.path_of(n) for n in batch_ids if n >= base_id]
        )
        if base_id == batch_ids[-1]:
            return df
        values = F.struct(*[name for name in df.columns if name not in self._keys])
        batch = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        latest_df = (
            df.withColumn("_batch", batch)
            .groupBy(*self._keys)
            .agg(F.max_by(values, "_batch").alias("_row"))
        )
        return latest_df.select(*self._keys, "_row.*").select(*df.columns)
