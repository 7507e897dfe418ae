"""Place categories of stations that the catalog has none for, learned from how labelled stations are used."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline import SUBSCRIBER
from towerline.operators.prediction import HOLDOUT_SHARE, SEED, Evaluation

# The day is cut into parts of this many hours, which a station with few pings still fills.
PART_HOURS = 3
TREES, DEPTH = 120, 8


def station_features(pings: DataFrame) -> DataFrame:
    """One row per station: its pings' shares by part of the day, on weekdays and at weekends, and their volume.

    Pings without a station are left out; those without a time count for the volume only.
    Every column is summed up before the shuffle, days of the month as bits.
    """
    part = F.floor(F.hour("start_time") / PART_HOURS)
    weekend = F.dayofweek("start_time").isin(1, 7)
    shares = [(F.count_if((part == i) & (weekend == w)) / F.count(F.lit(1))).alias(f"f_{'rest' if w else 'work'}_{i}")
              for w in (False, True) for i in range(24 // PART_HOURS)]
    people = F.approx_count_distinct(SUBSCRIBER, 0.02)
    return (pings.where(F.col("base_station").isNotNull()).groupBy("base_station")
            .agg(*shares, F.log1p(F.count(F.lit(1))).alias("f_pings"), F.log1p(people).alias("f_people"),
                 (F.count(F.lit(1)) / F.greatest(people, F.lit(1))).alias("f_pings_each"),
                 F.bit_count(F.coalesce(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.day("start_time"))), F.lit(0)))
                 .cast("double").alias("f_days")))


def station_labels(cells: DataFrame) -> DataFrame:
    """The category on most catalog rows of each station; of several, the least."""
    counts = (cells.where(F.col("bs_id").isNotNull() & F.col("bs_cat_seq").isNotNull())
              .groupBy("bs_id", "bs_cat_seq").agg(F.count(F.lit(1)).alias("_rows")))
    return counts.groupBy("bs_id").agg(F.max_by("bs_cat_seq", F.struct("_rows", -F.col("bs_cat_seq"))).alias("label"))


def _model(train: DataFrame) -> PipelineModel:
    features = [c for c in train.columns if c.startswith("f_")]
    index = StringIndexer(inputCol="label", outputCol="_label", stringOrderType="alphabetAsc").fit(train)
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_features", predictionCol="_predicted",
                                    numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=2, seed=SEED)
    return Pipeline(stages=[index.setHandleInvalid("keep"), VectorAssembler(inputCols=features, outputCol="_features"), forest,
                            IndexToString(inputCol="_predicted", outputCol="_name", labels=index.labels)]).fit(train)


def _predicted(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the category ``bs_cat_seq`` that stations like them have in ``train``."""
    few = [row.label for row in train.select("label").distinct().limit(2).collect()]
    if len(few) < 2:
        return rows.where(F.lit(bool(few))).withColumn("bs_cat_seq", F.lit(few[0] if few else None).cast("int"))
    return _model(train).transform(rows.drop("label")).withColumn("bs_cat_seq", F.col("_name").cast("int"))


def evaluate_categories(labelled: DataFrame) -> Evaluation:
    """Accuracy on a held-out fifth of the labelled stations, beside the share of its most common category."""
    train, test = labelled.randomSplit([1 - HOLDOUT_SHARE, HOLDOUT_SHARE], seed=SEED)
    scored = _predicted(train, test).select("base_station", "bs_cat_seq").join(test.select("base_station", "label"), "base_station")
    right = scored.agg(F.count(F.lit(1)), F.avg((F.col("bs_cat_seq") == F.col("label")).cast("double"))).first()
    most = test.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    return Evaluation(labelled.count(), right[0], right[1] or 0.0, most / max(1, right[0]))


def predict_categories(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, Evaluation]:
    """``base_station, bs_cat_seq`` of every station in ``features`` without a label, and the hold-out figures.

    Only categories of labelled stations in ``features`` are predicted; without any of those there are no rows.
    """
    rows = features.join(labels, F.col("base_station") == F.col("bs_id"), "left").drop("bs_id").checkpoint()
    labelled = rows.where(F.col("label").isNotNull())
    found = _predicted(labelled, rows.where(F.col("label").isNull()))
    return found.select("base_station", "bs_cat_seq"), evaluate_categories(labelled)
