"""Streaming k-means clustering of driving styles that adapts to drift in the fleet's behaviour."""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_seconds

from fleetgauge import schemas
from fleetgauge.functions.times import SECONDS_PER_DAY, utc_date
from fleetgauge.jobs.incremental import LiveTable
from fleetgauge.models.kmeans import ClusterModel, fit_kmeans, measure
from fleetgauge.models.scaling import fit_scaling
from fleetgauge.models.styles import CENTRE_SCHEMA, FEATURES, NUM_STYLES, apply_styles
from fleetgauge.operators.cleaning import valid_readings
from fleetgauge.sources import files
from fleetgauge.sources.incremental import AppendTable

_LABELLED_SCHEMA = schemas.columns(
    schemas.DRIVING_CLUSTERS,
    CENTRE_SCHEMA,
    Model_Version=schemas.LONG,
    Date=schemas.DATE,
)


@dataclass(frozen=True)
class _ModelState:
    """A model, its cluster weights (decayed reading counts) and the latest reading's arrival time."""

    model: ClusterModel
    weights: list[float]
    epoch_seconds: int


def _get_latest_arrival_time(readings: DataFrame) -> int | None:
    return readings.agg(F.max(unix_seconds("received_at"))).first()[0]


@dataclass(frozen=True)
class DriftingStylesTable(LiveTable):
    """Readings labelled by streaming k-means. Batch IDs are consecutive from 0, as in Structured Streaming.

    Each batch moves every centroid towards the mean of its assigned readings and updates the feature scaling.
    The weight of older readings halves every `half_life_days`. Cluster IDs are stable across batches.
    Readings are buffered without labels until there are `k` distinct feature vectors to initialize the centroids.
    """

    k: int = NUM_STYLES
    half_life_days: float = 7.0

    @property
    def _labelled(self) -> AppendTable:
        return AppendTable(self.spark, self.root, _LABELLED_SCHEMA)

    @property
    def _waiting(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/waiting", schemas.READINGS)

    def _memory_path(self, batch_id: int) -> str:
        return f"{self.root}/models/{batch_id}.json"

    def _recall(self, batch_id: int) -> _ModelState | None:
        content = files.read_json(self.spark, self._memory_path(batch_id))
        return (
            _ModelState(**content | {"model": ClusterModel.from_dict(content["model"])})
            if content
            else None
        )

    def _seed(self, readings: DataFrame) -> _ModelState | None:
        if readings.select(*FEATURES).distinct().limit(self.k).count() < self.k:
            return None
        fit = fit_kmeans(readings, fit_scaling(readings, FEATURES), [self.k])[0]
        return _ModelState(
            fit.model,
            [cluster.size for cluster in fit.clusters],
            _get_latest_arrival_time(readings),
        )

    def _update(self, state: _ModelState, readings: DataFrame) -> _ModelState:
        batch_scaling = fit_scaling(readings, FEATURES)
        if not batch_scaling.rows:
            return state
        latest_arrival = max(_get_latest_arrival_time(readings), state.epoch_seconds)
        half_lives = (
            (latest_arrival - state.epoch_seconds)
            / SECONDS_PER_DAY
            / self.half_life_days
        )
        decayed_weights = np.array(state.weights) * 0.5**half_lives
        model = replace(
            state.model,
            scaling=state.model.scaling.blended(batch_scaling, decayed_weights.sum()),
        )
        fit = measure(readings, [model])[0]
        sizes = np.array([cluster.size for cluster in fit.clusters], dtype=float)
        learning_rates = np.divide(
            sizes, decayed_weights + sizes, out=np.zeros_like(sizes), where=sizes > 0
        )[:, None]
        centres = (1 - learning_rates) * model.centres + learning_rates * fit.means
        return _ModelState(
            replace(model, centres=centres.tolist()),
            (decayed_weights + sizes).tolist(),
            latest_arrival,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = valid_readings(batch_df, "received_at")
        if state := self._recall(batch_id - 1):
            state = self._update(state, readings)
        else:
            self._waiting.add(readings, batch_id)
            readings = self._waiting.read()
            state = self._seed(readings)
        if state:
            metadata_columns = {
                "Model_Version": lit(batch_id),
                "Date": utc_date("received_at"),
            }
            self._labelled.add(
                apply_styles(readings, state.model).withColumns(metadata_columns),
                batch_id,
            )
        files.write_json(
            self.spark, self._memory_path(batch_id), asdict(state) if state else {}
        )

    def read(self) -> DataFrame:
        labelled_df = self._labelled.read().drop("Date")
        if self._labelled.last_commit().version:
            return labelled_df
        return labelled_df.unionByName(
            self._waiting.read().drop("received_at"), allowMissingColumns=True
        )

    def centre_history(self) -> DataFrame:
        """Return each cluster's centroid and number of assigned readings for every batch."""
        return (
            self.read()
            .groupBy("Model_Version", "Cluster", *CENTRE_SCHEMA.names)
            .agg(count("*").alias("Records"))
        )
