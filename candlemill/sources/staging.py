"""Batch staging: persist each run's rows so that validation and loading see the same data."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.operators.shuffles import is_large
from candlemill.operators.validation import build_validation_report
from candlemill.paths import SharedPath
from candlemill.schemas import FEATURE_PARQUET_OPTIONS, FEATURES, TICKER_VERDICTS

BATCH_NAME_TEMPLATE = "stocks_{run_day}_etl.{file_format}"

# Standard CSV that preserves any ticker value: whitespace, quotes, line breaks and empty strings.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted line breaks make a file unsplittable, so files are kept small enough for one task each.
_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "maxRecordsPerFile": 500_000},
    "parquet": FEATURE_PARQUET_OPTIONS,
}
# Short matches in numeric data are coincidental and cost more bits as back-references than as
# literals. zlib's filtered strategy skips them at compression level 4 and above.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "zlib.compress.strategy": "FILTERED",
}
# The reader needs a custom null sentinel to distinguish an empty field (null) from "" (a string).
_READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\x00null"},
    "parquet": {},
}

_STAGED_MARKER = "_STAGED"
_VALIDATED_MARKER = "_VALIDATED"
_LOAD_BEGUN_MARKER = "_LOAD_BEGUN"
_LOAD_FINISHED_MARKER = "_LOAD_FINISHED"


@dataclass(frozen=True)
class StagingArea:
    """A directory of staged batches for one target, each named by its run date.

    Marker files track each batch's load progress, so a restart needs no other state.
    """

    spark: SparkSession
    folder: str
    file_format: Literal["csv", "parquet"] = "csv"

    def path_for(self, run_day: date) -> str:
        return f"{self.folder}/{BATCH_NAME_TEMPLATE.format(run_day=run_day, file_format=self.file_format)}"

    def find(self, run_day: date) -> str | None:
        """Return the batch path for ``run_day``, or None if no batch was fully staged."""
        return self._find(run_day, _STAGED_MARKER)

    def find_loaded(self, run_day: date) -> str | None:
        return self._find(run_day, _LOAD_FINISHED_MARKER)

    def write(self, features_df: DataFrame, run_day: date) -> str:
        """Stage a batch, overwriting any earlier batch for the same day, and return its path.

        CSV output is gzipped when the source is large.
        """
        path = self.path_for(run_day)
        if path in self.open_batches():
            raise RuntimeError(
                f"{path} is partly loaded; finish that load before staging again"
            )
        options = _WRITE_OPTIONS[self.file_format]
        if self.file_format == "csv" and is_large(features_df):
            options = options | _GZIP_OPTIONS
        features_df.write.save(path, self.file_format, "overwrite", **options)
        (SharedPath(self.spark, path) / _STAGED_MARKER).write_once(
            features_df.schema.json()
        )
        return path

    def read(self, path: str) -> DataFrame:
        """Read a batch with the schema it was staged with, falling back to ``FEATURES``."""
        marker = SharedPath(self.spark, path) / _STAGED_MARKER
        schema_json = marker.read_text() if marker.exists() else ""
        schema = (
            StructType.fromJson(json.loads(schema_json)) if schema_json else FEATURES
        )
        options = _READ_OPTIONS[self.file_format]
        return self.spark.read.load(path, self.file_format, schema, **options)

    def verdicts_path(self, path: str) -> str:
        """Return the path of a batch's per-ticker validation report, writing it on the first call.

        Restaging the same day produces a new report and leaves the old one in place.
        """
        marker = SharedPath(self.spark, path) / _VALIDATED_MARKER
        if not marker.exists():
            report_name = (
                f"{path.rpartition('/')[2].partition('.')[0]}-{uuid4().hex[:12]}"
            )
            report_df = build_validation_report(self.read(path), "ticker")
            report_df.write.parquet(f"{self.folder}/reports/{report_name}")
            marker.write_once(report_name)
        return f"{self.folder}/reports/{marker.read_text()}"

    def verdicts(self, path: str) -> DataFrame:
        """Return each ticker's row count, violations per check and ``verdict`` for a batch."""
        return self.spark.read.schema(TICKER_VERDICTS).parquet(self.verdicts_path(path))

    @contextmanager
    def loading(self, path: str) -> Iterator[None]:
        """Mark the batch load as started, then as finished if the block exits without an error."""
        batch_path = SharedPath(self.spark, path)
        (batch_path / _LOAD_BEGUN_MARKER).write_once()
        yield
        (batch_path / _LOAD_FINISHED_MARKER).write_once()

    def open_batches(self) -> list[str]:
        """Return the paths of batches whose load started but did not finish, oldest first."""
        root = SharedPath(self.spark, self.folder)
        batch_pattern = BATCH_NAME_TEMPLATE.format(
            run_day="*", file_format=self.file_format
        )
        started, finished = (
            {match.split("/")[0] for match in root.glob(f"{batch_pattern}/{marker}")}
            for marker in (_LOAD_BEGUN_MARKER, _LOAD_FINISHED_MARKER)
        )
        return [f"{self.folder}/{name}" for name in sorted(started - finished)]

    def _find(self, run_day: date, marker: str) -> str | None:
        path = self.path_for(run_day)
        return path if (SharedPath(self.spark, path) / marker).exists() else None
