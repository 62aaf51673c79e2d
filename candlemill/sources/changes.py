"""Merge-on-read change sets, stored alongside a table until it is compacted."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.paths import OwnedFolder, SharedPath

# Partition columns: the change set ID (later sets sort last) and the deletion flag.
CHANGE_SET = "change_set"
IS_DELETION = "is_deletion"

_COMMITTED, _APPLIED = "_COMMITTED", "_APPLIED"


class ChangeSetStore:
    """A store of change sets, with one Parquet folder per merge.

    A ``_COMMITTED`` marker file publishes a set atomically, and an ``_APPLIED`` marker retires it.
    """

    def __init__(self, root: SharedPath):
        self.root = root
        self._own: dict[str, OwnedFolder] = {}

    def pending(self) -> list[str]:
        """Return the names of the change sets that readers must apply, oldest first."""
        return sorted(self._marked(_COMMITTED) - self._marked(_APPLIED))

    def sizes(self) -> list[int]:
        return [(self.root / name).size() for name in self.pending()]

    def obsolete(self) -> list[str]:
        """Return the paths of applied change sets from earlier runs, which are no longer read."""
        return [f"{self.root}/{name}" for name in sorted(self._marked(_APPLIED))]

    def has_deletions(self) -> bool:
        return not self._marked(f"{IS_DELETION}=true").isdisjoint(self.pending())

    def folders(self, pattern: str) -> set[str]:
        """Return the table's partition folders that match ``pattern`` and have pending changes."""
        pending = set(self.pending())
        path_parts = (
            path.split("/", 2)
            for path in self.root.glob(f"*/{IS_DELETION}=*/{pattern}")
        )
        return {folder for name, _, folder in path_parts if name in pending}

    def read(self, schema: StructType) -> DataFrame:
        """Read all pending change sets. At least one must be pending."""
        partition_columns = {CHANGE_SET: schemas.STRING, IS_DELETION: schemas.BOOLEAN}
        reader = self.root.spark.read.schema(
            schemas.schema(schema, **partition_columns)
        )
        paths = (f"{self.root}/{name}" for name in self.pending())
        return reader.option("basePath", str(self.root)).parquet(*paths)

    def commit(self, writer: DataFrameWriter) -> None:
        """Commit a change set, partitioned by ``IS_DELETION`` first. Empty sets are discarded."""
        sequence_numbers = (
            int(name.partition("=")[2].partition("-")[0]) for name in self.pending()
        )
        folder = OwnedFolder(
            self.root, f"{CHANGE_SET}={max(sequence_numbers, default=0) + 1:08d}"
        )
        writer.parquet(str(folder), mode="append")
        if not folder.glob(f"{IS_DELETION}=*"):
            folder.remove()
            return
        (folder / _COMMITTED).write_once()
        self._own[str(folder).rpartition("/")[2]] = folder

    def mark_applied(self) -> None:
        """Mark pending sets as applied, oldest first, since reapplying the newest is idempotent."""
        for name in self.pending():
            (self.root / name / _APPLIED).write_once()
            if name in self._own:
                self._own.pop(name).remove(first=_COMMITTED)

    def _marked(self, entry: str) -> set[str]:
        return {match.partition("/")[0] for match in self.root.glob(f"*/{entry}")}
