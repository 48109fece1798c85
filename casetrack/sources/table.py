"""Plain Parquet tables that are overwritten by writing to a staging directory and renaming it.

Spark's `overwrite` mode deletes the old rows before it writes the new ones, so a failed job loses
the table. Here a table's directory holds only its current data, so any engine can read it::

    <name>/[<partition column>=<value>/]part-*.parquet
    _<name>.work/staged-<id>/        an in-progress or failed write
    _<name>.work/superseded-<id>/    data replaced by a write

A table supports one writer at a time, and a scan that overlaps a swap must be retried.
"""

import json
import posixpath
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from casetrack.errors import MissingTableError, UnreadableTableError
from casetrack.functions.text import quoted
from casetrack.session import WRITE_SETTINGS, configured, create_empty_df
from casetrack.sources.files import HadoopFiles

_COMMIT_METADATA_FILE = "_receipt.json"


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata stored with each write: the schema and, optionally, a row count or micro-batch ID."""

    schema: StructType
    rows: int | None = None
    batch: int | None = None
    write: str = field(default_factory=lambda: uuid4().hex)

    def to_json(self) -> str:
        """Serialize the metadata to JSON."""
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})


class Table:
    """A stored table, optionally partitioned by one string column that is never null or empty."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        parent, self.name = posixpath.split(self.path)
        self.partition_by = partition_by
        self._files = HadoopFiles(spark, path)
        self._work = posixpath.join(parent, f"_{self.name}.work")
        self._incoming = f"{self._work}/incoming"
        self._own_receipt: CommitMetadata | None = None
        self._own_entries: set[str] = set()

    def receipt(self) -> CommitMetadata | None:
        """Return the latest commit metadata, or None if no write has been committed."""
        if self._files.exists(self._incoming):
            raise UnreadableTableError(
                f"{self.path} is being swapped; rerun a job that stopped"
            )
        if not self._files.exists(f"{self.path}/{_COMMIT_METADATA_FILE}"):
            return None
        try:
            fields = json.loads(
                self._files.read_text(f"{self.path}/{_COMMIT_METADATA_FILE}")
            )
            return CommitMetadata(
                **fields | {"schema": StructType.fromJson(fields["schema"])}
            )
        except (ValueError, KeyError, TypeError, Py4JJavaError) as error:
            raise UnreadableTableError(f"damaged receipt in {self.path}") from error

    def published(self) -> CommitMetadata:
        """Return the latest commit metadata, raising `MissingTableError` if there is none."""
        if metadata := self.receipt():
            return metadata
        raise MissingTableError(f"no table at {self.path}")

    def partitions(self) -> list[str]:
        """List the table's partition values, including those of empty partitions."""
        return self._values_in(self.path)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        schema = self.published().schema
        paths = [self.path]
        if partitions is not None:
            existing_partitions = sorted(set(partitions) & set(self.partitions()))
            paths = [
                f"{self.path}/{self.partition_by}={value}"
                for value in existing_partitions
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        options = {
            "basePath": self.path,
            "parquet.page.verify-checksum.enabled": "true",
        }
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        return df.selectExpr(*map(quoted, schema.names)) if self.partition_by else df

    def verified_count(self) -> int:
        """Count rows, decoding every value. Fails on a corrupt page or a row count mismatch."""
        df = self.read()
        expected_count = self.published().rows
        count, _ = df.agg(
            F.count("*"), F.max(xxhash64(*map(quoted, df.columns)))
        ).first()
        if expected_count not in (None, count):
            raise UnreadableTableError(
                f"{self.path} holds {count:,} rows of {expected_count:,} written"
            )
        return count

    def replace(self, rows: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the whole table. The listed `partitions` are created even if empty."""
        self.publish(self.stage(rows, partitions), CommitMetadata(rows.schema))

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[str], batch: int | None = None
    ) -> None:
        """Overwrite the given partitions, even those that become empty, leaving the rest untouched.

        Streaming queries call this indefinitely, so superseded data written by this instance is
        deleted rather than archived.
        """
        self.finish_swap()
        if self._own_receipt and self._own_receipt != self.receipt():
            self._own_entries.clear()
        staging_dir = self.stage(rows, partitions)
        metadata = CommitMetadata(rows.schema, batch=batch)
        self._files.create_text(staging_dir, _COMMIT_METADATA_FILE, metadata.to_json())
        self._files.move(staging_dir, self._incoming)
        self._own_entries.update(self._swap(removable=self._own_entries))
        self._own_receipt = metadata
        self._files.remove(self._incoming)

    def stage(self, rows: DataFrame, partitions: Iterable[str] = ()) -> str:
        """Write rows to a new staging directory. Empty input still yields a schema-only file."""
        staging_dir = f"{self._work}/staged-{uuid4().hex}"
        with configured(rows.sparkSession, WRITE_SETTINGS):
            rows.write.parquet(
                staging_dir, partitionBy=self.partition_by, compression="zstd"
            )
        written_partitions = self._values_in(staging_dir)
        for index, value in enumerate(
            sorted(set(partitions) - set(written_partitions))
        ):
            empty_partition_dir = f"{staging_dir}/{self.partition_by}={value}"
            if written_partitions or index:
                self._files.make_folder(empty_partition_dir)
            else:
                create_empty_df(
                    self.spark, rows.drop(self.partition_by).schema
                ).write.parquet(empty_partition_dir)
        return staging_dir

    def publish(self, staging_dir: str, metadata: CommitMetadata) -> None:
        """Promote a completed staging directory to the table path and archive the previous version."""
        self.finish_swap()
        self._files.create_text(staging_dir, _COMMIT_METADATA_FILE, metadata.to_json())
        superseded_dir = f"{self._work}/superseded-{uuid4().hex}"
        if table_existed := self._files.exists(self.path):
            self._files.move(self.path, superseded_dir)
        try:
            self._files.move(staging_dir, self.path)
        except (OSError, Py4JJavaError):
            if table_existed:
                self._files.move(superseded_dir, self.path)
            raise

    def finish_swap(self) -> None:
        """Complete an interrupted partition swap, if any, by moving in the remaining partitions."""
        if self._files.exists(self._incoming):
            self._swap(removable=())
            self._files.move(self._incoming, f"{self._work}/staged-{uuid4().hex}")

    def unused_folders(self) -> list[str]:
        """List superseded and staging directories, which are safe to delete when no job is running."""
        names = self._files.names(self._work, "{staged,superseded}-*")
        return [f"{self._work}/{name}" for name in names]

    def _swap(self, removable: Collection[str]) -> list[str]:
        superseded_dir = f"{self._work}/superseded-{uuid4().hex}"
        entries = self._files.names(
            self._incoming, f"{{{self.partition_by}=*,{_COMMIT_METADATA_FILE}}}"
        )
        for name in set(entries) & set(self._files.names(self.path, "*")):
            if name in removable:
                self._files.remove(f"{self.path}/{name}")
            else:
                self._files.move(f"{self.path}/{name}", f"{superseded_dir}/{name}")
        for name in entries:
            self._files.move(f"{self._incoming}/{name}", f"{self.path}/{name}")
        return entries

    def _values_in(self, directory: str) -> list[str]:
        names = (
            self._files.names(directory, f"{self.partition_by}=*")
            if self.partition_by
            else []
        )
        return [unquote(name.partition("=")[2]) for name in names]
