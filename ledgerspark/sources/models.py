"""Versioned storage for published models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.times import time_literal, utc_now
from ledgerspark.schemas import LONG, MODEL_WEIGHTS, extend_schema
from ledgerspark.sources.folders import Folder
from ledgerspark.sources.inputs import read_parquet

_STORED_SCHEMA = extend_schema(MODEL_WEIGHTS, occurrences=LONG)
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"


class ModelStore:
    """A store of model versions in the ``model_weights`` table layout, which combines vocabulary and weights.

    Each version is published atomically to a subfolder named after its publish time and is never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def publish(self, weights: DataFrame, source: str = "examples") -> datetime:
        """Publish the result of ``training.fit`` as the latest version and return its timestamp.

        ``source`` is a short name for the training data source.
        """
        lower_bounds = [
            version + timedelta(microseconds=1) for version in self.versions()[-1:]
        ]
        published_at = max([utc_now(), *lower_bounds])
        versioned = weights.withColumn(
            "published_at", time_literal(published_at)
        ).select(_STORED_SCHEMA.names)
        self.folder.publish(
            f"{published_at:{_TIMESTAMP_FORMAT}}.{source}", versioned.write.parquet
        )
        return published_at

    def paths(self) -> dict[datetime, str]:
        """Return each version's path, keyed by publish time, oldest first."""
        return {
            datetime.strptime(
                name.partition(".")[0], _TIMESTAMP_FORMAT
            ): f"{self.folder.path}/{name}"
            for name in self.folder.names()
        }

    def versions(self) -> list[datetime]:
        """Return the publish time of each version, oldest first."""
        return list(self.paths())

    def newest(self) -> datetime:
        """Return the publish time of the latest version."""
        versions = self.versions()
        if not versions:
            raise LookupError(f"no model has been published in {self.folder.path}")
        return versions[-1]

    def newest_source(self) -> str | None:
        """Return the latest version's training data source, or None if nothing has been published."""
        names = self.folder.names()
        return names[-1].partition(".")[2] if names else None

    def weights(self, *versions: datetime) -> DataFrame:
        """Read the weights of the given versions."""
        return self._read(*versions).select(MODEL_WEIGHTS.names)

    def vocabulary(self, version: datetime) -> DataFrame:
        """Read a version's tokens and their occurrence counts in the training data."""
        return self._read(version).select("token", "occurrences").distinct()

    def _read(self, *versions: datetime) -> DataFrame:
        paths = self.paths()
        return read_parquet(
            self.folder.spark, [paths[version] for version in versions], _STORED_SCHEMA
        )


def list_model_versions(weights: DataFrame) -> list[datetime]:
    """Return the distinct publish times in ``weights``, one per training run, oldest first."""
    return sorted(
        row.published_at for row in weights.select("published_at").distinct().collect()
    )
