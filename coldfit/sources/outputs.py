"""Versioned outputs with atomic commits.

Each run writes a new numbered version in its output directory and adds the commit marker last. Readers
use the latest committed version. A rerun therefore supersedes the result without duplicating it, an
interrupted run leaves the previous result intact, and earlier versions are never deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldfit.functions.numeric import quoted
from coldfit.session import new_temp_path, run_concurrently, tune_for_wide_rows
from coldfit.sources.documents import Model, from_document, to_document
from coldfit.sources.files import HadoopFileSystem
from coldfit.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

_COMPLETE = "_COMPLETE"
_SCHEMA_FILE = "_schema.json"
_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")
# Low-cardinality columns stay dictionary-encoded. High-cardinality doubles fall back to plain encoding early,
# because eighty large dictionaries do not fit in the CPU cache and slow down both writes and reads.
_PARQUET_OPTIONS = {"parquet.dictionary.page.size": str(32 * 2**10)}


class Version:
    """The Parquet tables and JSON documents written by a single run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._files = HadoopFileSystem(spark, path)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, which truncates its lineage."""
        if df.isLocal():
            df = df.coalesce(1)
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            f"{self.path}/{name}"
        )
        self.declare_table(name, df.schema)
        return self.table(name)

    def declare_table(self, name: str, schema: StructType) -> None:
        """Save a table's schema, so that it can be read even if it has no Parquet files."""
        self._files.create_text(f"{self.path}/{name}/{_SCHEMA_FILE}", schema.json())

    def write_tables(self, **tables: DataFrame) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )

    def table(self, name: str) -> DataFrame:
        """Read a table, preserving its original column order."""
        tune_for_wide_rows(self.spark)
        schema = StructType.fromJson(
            json.loads(self._files.read_text(f"{self.path}/{name}/{_SCHEMA_FILE}"))
        )
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def has(self, name: str) -> bool:
        """Return whether this version contains a table or document with the given name."""
        return any(
            self._files.exists(f"{self.path}/{name}{suffix}")
            for suffix in ("", ".json")
        )

    def save(self, name: str, value: Any) -> None:
        """Save a fitted model or plain data as ``name.json``."""
        self._files.create_text(
            f"{self.path}/{name}.json", json.dumps(to_document(value))
        )

    def load(self, name: str, target_type: type[Model] = dict) -> Model:
        """Load a document written by :meth:`save` as an instance of ``target_type``."""
        return from_document(
            target_type, json.loads(self._files.read_text(f"{self.path}/{name}.json"))
        )


class Output:
    """An output directory containing numbered versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, path)

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, purpose: str) -> Output:
        """Return the output at ``path``, defaulting to a new path named after ``purpose`` in the shared directory."""
        return cls(spark, path or new_temp_path(spark, purpose))

    def __truediv__(self, name: str) -> Output:
        return Output(self.spark, f"{self.path}/{name}")

    @contextmanager
    def publish(self, after: Version | None = None) -> Iterator[Version]:
        """Open a new version and commit it if the ``with`` block succeeds. Its scratch tables are deleted on exit.

        Pass the latest version as ``after`` to avoid listing the directory.
        """
        names = [after.name] if after else self._version_names()
        next_number = (
            int(_VERSION_PATTERN.fullmatch(names[-1]).group(1)) + 1 if names else 1
        )
        version = self.version(f"v{next_number:08d}-{uuid.uuid4().hex[:8]}")
        with scratch_scope():
            yield version
        self._files.create_text(f"{version.path}/{_COMPLETE}", "")
        logger.info("Published %s", version.path)

    def publish_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a version containing a single table, and return that table."""
        with self.publish() as version:
            return version.write_table(name, df, partition_by)

    def publish_model(self, model: Any) -> None:
        """Publish a version containing a single model, unless the model had no training rows."""
        if not getattr(model, "is_fitted", True):
            logger.warning(
                "The new model has no training rows, so %s is left as it is.", self.path
            )
            return
        with self.publish() as version:
            version.save("model", model)

    def stage(
        self, inputs: dict[str, Any], build: Callable[[Version], Any], resume: bool
    ) -> Version:
        """Publish the output of ``build``. With ``resume``, reuse the latest version if its ``inputs`` match."""
        latest = self.latest() if resume else None
        if (
            latest
            and latest.has("inputs")
            and latest.load("inputs") == to_document(inputs)
        ):
            logger.info("Reusing %s", latest.path)
            return latest
        with self.publish() as version:
            build(version)
            version.save("inputs", inputs)
        return version

    def version(self, name: str) -> Version:
        """Return the version with the given name."""
        return Version(self.spark, f"{self.path}/{name}")

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._version_names()):
            if self._files.exists(f"{self.path}/{name}/{_COMPLETE}"):
                yield self.version(name)

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise :class:`FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return version

    def _version_names(self) -> list[str]:
        return [
            name
            for name in self._files.children(self.path)
            if _VERSION_PATTERN.fullmatch(name)
        ]
