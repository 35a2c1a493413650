"""Versioned job outputs with atomic commits.

Overwriting a directory in place leaves nothing to read if the job fails midway. Instead, each write
goes to a new version directory (`v00000001`, `v00000002`, ...) and is committed with a marker file.
Readers use the latest committed version, so a rerun replaces the previous result only once complete.
A version can list the earlier versions it depends on in `builds_on`. Nothing is deleted;
`superseded` lists the versions that are safe to remove. Assumes a single writer per output.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payrank.functions.sql import quoted
from payrank.sources import files

log = logging.getLogger(__name__)

_MARKER = "_PUBLISHED.json"
_VERSION_GLOB = "v" + "[0-9]" * 8


@dataclass(frozen=True)
class Version:
    """A version's directory and the metadata (`facts`) recorded by its writer."""

    path: str
    facts: dict

    @property
    def name(self) -> str:
        """The directory name, e.g. v00000007."""
        return self.path.rpartition("/")[2]

    @property
    def schema(self) -> StructType:
        """The schema of the stored table."""
        return StructType.fromJson(self.facts["schema"])


@dataclass(frozen=True)
class Output:
    """The location of a versioned output, or a parent directory of outputs: `output / "scores"`."""

    spark: SparkSession
    folder: str

    def __truediv__(self, name: str) -> "Output":
        return Output(self.spark, f"{self.folder.rstrip('/')}/{name}")

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in files.list_names_descending(
            self.spark, f"{self.folder}/{_VERSION_GLOB}"
        ):
            metadata = files.read_json(self.spark, f"{self.folder}/{name}/{_MARKER}")
            if metadata is not None:
                yield Version(f"{self.folder}/{name}", metadata)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, raising FileNotFoundError if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return version

    def superseded(self) -> list[str]:
        """Return the paths of older committed versions that the current version does not depend on."""
        current, *older_versions = self.versions()
        dependencies = set(current.facts.get("builds_on", ()))
        return [
            version.path
            for version in older_versions
            if version.name not in dependencies
        ]

    def was_published_with(self, **metadata) -> bool:
        """Return whether a current version exists and has the given metadata values."""
        version = self.latest()
        return version is not None and all(
            version.facts.get(key) == value for key, value in metadata.items()
        )

    @contextmanager
    def publishing(self, **metadata) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        last_version_name = next(
            files.list_names_descending(self.spark, f"{self.folder}/{_VERSION_GLOB}"),
            "v0",
        )
        version = Version(
            f"{self.folder}/v{int(last_version_name[1:]) + 1:08d}", metadata
        )
        yield version
        files.write_json(self.spark, f"{version.path}/{_MARKER}", version.facts)
        log.info("published %s", version.path)

    def record(self, **metadata) -> None:
        """Publish a metadata-only version."""
        with self.publishing(**metadata):
            pass

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata
    ) -> DataFrame:
        """Publish `df` as Parquet and read it back, truncating its lineage."""
        with self.publishing(schema=df.schema.jsonValue(), **metadata) as version:
            df.write.parquet(version.path, partitionBy=list(partition_by) or None)
        return self.read(version)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or self.current()
        df = self.spark.read.schema(version.schema).parquet(version.path)
        return (
            df
            if df.columns == version.schema.names
            else df.selectExpr(*map(quoted, version.schema.names))
        )
