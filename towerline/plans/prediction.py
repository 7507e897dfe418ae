"""Learning jobs: gender and age band of subscribers, categories of stations, segments of similar rhythm."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from towerline.operators import prediction as ops
from towerline.operators import segments, stations
from towerline.operators.calendar import sample_calendar
from towerline.operators.profiles import profile_labels
from towerline.operators.tagging import mobility_tags
from towerline.session import checkpoint_root, new_work_dir
from towerline.sources.tables import Tables


_log = logging.getLogger(__name__)


@dataclass
class PredictionRun:
    predictions: str
    evaluation: ops.Evaluation
    evaluation_table: str


def _record(spark: SparkSession, target: str, model: str, evaluation: ops.Evaluation) -> str:
    """Keep the hold-out figures as a one-row table beside the predictions."""
    path = f"{target}_evaluation"
    spark.createDataFrame([{"model": model, **asdict(evaluation)}]).write.parquet(path)
    _log.info("%s: hold-out %s, baseline %s, labelled %s", model, evaluation.score,
              evaluation.baseline, evaluation.labelled)
    return path


def _inputs(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    cal = sample_calendar(spark)
    known = ops.subscriber_features(
        mobility_tags(t.pings, t.cell_catalog, t.category_weights, cal), t.pings)
    targets = ops.subscriber_features(
        mobility_tags(t.guess_pings, t.cell_catalog, t.category_weights, cal), t.guess_pings)
    # Training reads its input many times; materialise the features once in
    # the checkpoint folder so the tagging is not recomputed every round.
    checkpoint_root(spark)
    return known.checkpoint(), targets.checkpoint(), profile_labels(t.profiles).checkpoint()


def run_gender(spark: SparkSession, base_dir: str, target: str) -> PredictionRun:
    """Evaluate on a hold-out fifth, then train on all labels and write predictions."""
    known, targets, labels = _inputs(spark, base_dir)
    evaluation = ops.evaluate_gender(known, labels)
    ops.predict_gender(known, labels, targets).write.parquet(target)
    return PredictionRun(target, evaluation, _record(spark, target, "gender_accuracy", evaluation))


def run_band(spark: SparkSession, base_dir: str, target: str) -> PredictionRun:
    known, targets, labels = _inputs(spark, base_dir)
    evaluation = ops.evaluate_band(known, labels)
    ops.predict_band(known, labels, targets).write.parquet(target)
    return PredictionRun(target, evaluation, _record(spark, target, "band_mean_abs_error", evaluation))


def predict_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender predictions; the hold-out accuracy and majority share are kept beside them."""
    run = run_gender(spark, base_dir, f"{new_work_dir(spark, 'gender')}/predictions")
    return spark.read.parquet(run.predictions)


def predict_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age band predictions; the hold-out error and the median baseline are kept beside them."""
    run = run_band(spark, base_dir, f"{new_work_dir(spark, 'band')}/predictions")
    return spark.read.parquet(run.predictions)


def subscriber_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five segments of subscribers by their mean leave and return times; the table of segments is kept beside them."""
    t = Tables(spark, base_dir)
    target = new_work_dir(spark, "segments")
    tags = mobility_tags(t.pings, t.cell_catalog, t.category_weights, sample_calendar(spark))
    members, summary = segments.subscriber_segments(tags)
    members.write.parquet(f"{target}/members")
    summary.write.parquet(f"{target}/segments")
    return spark.read.parquet(f"{target}/members")


def predict_station_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place categories for stations without one; the hold-out accuracy and majority share are kept beside them."""
    t = Tables(spark, base_dir)
    checkpoint_root(spark)
    target = f"{new_work_dir(spark, 'station_categories')}/predictions"
    found, evaluation = stations.predict_categories(stations.station_features(t.pings), stations.station_labels(t.cell_catalog))
    found.write.parquet(target)
    _record(spark, target, "station_category_accuracy", evaluation)
    return spark.read.parquet(target)
