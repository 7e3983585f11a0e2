"""Stream files from a landing directory, using the same full listing as the batch jobs."""

from pyspark.sql import DataFrame

from boxreel.filesystem import StoragePath, TempDirectory, escape_glob
from boxreel.functions.frames import derive
from boxreel.operators.ordering import with_running_totals
from boxreel.runtime import materialize, materialize_and_measure, write_parquet
from boxreel.sources.files import FileBatch, Landing
from boxreel.streaming.pace import Pace

_INVENTORY_SCHEMA = """path string, length bigint, modified bigint, relative string, feed string, file_name string,
    has_extension boolean"""
# Per-file overhead counted toward the batch size, so that batches of empty files are also bounded.
_FILE_BYTES = 4 << 10


class LandingInventory:
    """An append-only inventory of landed files, stored in ``folder``.

    Each batch of new files adds one Parquet file, which Spark's file source picks up.
    Files are deduplicated by path and recorded regardless of their name or age.
    """

    def __init__(self, landing: Landing, folder: str, pace: Pace):
        self._spark = landing.spark
        self._landing = landing
        self._folder = folder
        self._pace = pace
        StoragePath(self._spark, folder).make_folder()
        self.enter_new_files()

    def enter_new_files(self) -> None:
        """List the landing directory and append new files to the inventory in batches, ordered by name."""
        self._listed = self._landing.inventory().files
        inventory_df = self._spark.read.load(
            escape_glob(self._folder),
            "parquet",
            _INVENTORY_SCHEMA,
            recursiveFileLookup=True,
        )
        new_files_df = derive(
            self._listed.rows.join(inventory_df, "relative", "anti"),
            n=f"length + {_FILE_BYTES}",
        )
        new_files_df, metrics = materialize_and_measure(new_files_df, size="sum(n)")
        if not metrics["size"]:
            return
        batch_expr = f"before DIV {self._pace.bytes_per_batch(metrics['size'])}"
        batched_df = materialize(
            derive(
                with_running_totals(new_files_df, ["file_name", "relative"]),
                batch=batch_expr,
            )
        )
        for (batch_number,) in sorted(batched_df.select("batch").distinct().collect()):
            batch_df = (
                batched_df.where(f"batch = {batch_number}")
                .select(inventory_df.columns)
                .coalesce(1)
            )
            write_parquet(
                batch_df,
                str(TempDirectory(self._spark, self._folder, f"{batch_number:09d}")),
            )

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.options(
            recursiveFileLookup=True, **self._pace.source_options(files=1)
        )
        return reader.load(escape_glob(self._folder), "parquet", _INVENTORY_SCHEMA)

    def delivery(self, batch_df: DataFrame) -> FileBatch:
        """Return the files listed in a micro-batch of the inventory stream."""
        return FileBatch(self._listed.with_rows(batch_df).stored())
