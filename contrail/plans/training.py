"""The weekly retraining chain and its stages, plus route delay features.

Stages (each may be run alone; the weekly job runs them in order and writes
each stage's snapshot, replacing the previous one):

1. ``feature_extraction`` - the 13 model columns of labelled gold rows, a
   seeded 1.5% sample.
2. ``feature_cleaning`` - both delays as DOUBLE.
3. ``time_feature_extraction`` - UTC clock text and hours.
4. ``feature_encoding_fit`` - fit the category encoder, emit vectors.
5. ``delay_model_training`` - split, fit encoder and booster, evaluate, save.

Seeded draws hash each row's values, so samples and splits do not change with
the files or tasks that hold the rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import flight_date_of
from contrail.operators import encoding, features, model, sampling, target_encoding
from contrail.operators.flatten import RECORD_KEYS, typed_from_gold_text, typed_from_records
from contrail.operators.reports import error_metrics, mark_of
from contrail.schemas import CATEGORY_COLUMNS, MODEL_COLUMNS
from contrail.session import new_run_dir, shared_dir, use_utc
from contrail.sources.catalog import ROW_KEY, read_table, with_row_key
from contrail.sources.gold import write_snapshot

log = logging.getLogger(__name__)

TRAINING_SAMPLE = 0.015
DOWNSAMPLE_THRESHOLD = 100000
TRAIN_FRACTION = 0.8
BACKTEST = (
    "month_start date, n_train long, n_test long, rmse double, mae double, r2 double, baseline_rmse double, baseline_mae double"
)
TIME_COLUMNS = ["dep_time", "arr_time", "dep_hour", "arr_hour"]


def _labelled_text(spark: SparkSession, root: str) -> DataFrame:
    return features.labelled(features.model_columns(read_table(spark, root, "loaded_flights")))


def labelled_sample(spark: SparkSession, root: str, fraction: float = TRAINING_SAMPLE) -> DataFrame:
    """Labelled model rows (text as stored, ``row_key`` kept), sampled with seed 42."""
    return sampling.sampled_rows(_labelled_text(spark, root), fraction)


def feature_extraction(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stage one: labelled gold rows as model columns, a seeded 1.5% sample."""
    run = work_dir or new_run_dir(spark, "feature_extraction")
    snap = write_snapshot(labelled_sample(spark, root), f"{run}/model_features")
    return snap.select(*MODEL_COLUMNS)


def feature_cleaning(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stage two: every projected gold row with both delays as DOUBLE."""
    run = work_dir or new_run_dir(spark, "feature_cleaning")
    cleaned = features.cast_delays(features.model_columns(read_table(spark, root, "loaded_flights")))
    return write_snapshot(cleaned, f"{run}/model_features_cleaned").select(*MODEL_COLUMNS)


def _cleaned_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with a key for draws; nothing else is shuffled to number them."""
    return features.cast_delays(with_row_key(_labelled_text(spark, root)).drop("number"))


def _time_rows(spark: SparkSession, root: str) -> DataFrame:
    return features.with_clock_features(_cleaned_labelled(spark, root))


def time_feature_extraction(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stage three: labelled cleaned rows with scheduled clock text and hours (UTC)."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "time_features")
    timed = features.with_clock_features(features.cast_delays(_labelled_text(spark, root)))
    return write_snapshot(timed, f"{run}/model_features_time").select(*MODEL_COLUMNS, *TIME_COLUMNS)


def downsample_large(
    spark: SparkSession, root: str, threshold: int = DOWNSAMPLE_THRESHOLD
) -> DataFrame:
    """Labelled cleaned rows, halved with seed 42 only when there are more than ``threshold``."""
    rows = _cleaned_labelled(spark, root)
    return sampling.downsample_large(rows, [ROW_KEY], threshold).select(*MODEL_COLUMNS)


def train_test_split(spark: SparkSession, root: str, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Labelled cleaned rows, each tagged ``train`` (about 80%) or ``test``, reproducibly."""
    rows = _cleaned_labelled(spark, root)
    return sampling.with_split(rows, [ROW_KEY], train_fraction).select(*MODEL_COLUMNS, "split")


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Each airline and airport value of labelled gold with its frequency index."""
    return encoding.vocabulary(features.labelled(features.model_columns(read_table(spark, root, "loaded_flights"))))


def fitted_encoder_path(spark: SparkSession, root: str, run: str):
    """Fit the encoder on all labelled time-feature rows, save it under ``run``, reload it."""
    use_utc(spark)
    path = f"{run}/encoder"
    encoding.save_model(encoding.fit_encoder(_time_rows(spark, root)), path)
    return encoding.load_model(path)


def feature_encoding_fit(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stage four: fit the category encoder and emit one vector and label per row."""
    run = work_dir or new_run_dir(spark, "feature_encoding")
    encoder = fitted_encoder_path(spark, root, run)
    encoded = encoding.encode(encoder, _time_rows(spark, root), keep=["arr_delay"])
    return encoding.as_arrays(write_snapshot(encoded.select("features", "arr_delay"), f"{run}/model_encoded"))


def model_path(spark: SparkSession, root: str, job: str, work_dir: str | None = None) -> str:
    """Where the model that ``job`` trains on the folder ``root`` is kept.

    Without a ``work_dir`` it is the same place in every session, so a
    forecast finds the model that an earlier run saved.
    """
    if work_dir:
        return f"{work_dir}/delay_model"
    return f"{shared_dir(spark)}/contrail/models/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def saved_model(spark: SparkSession, root: str, train: Callable[..., DataFrame]):
    """The model that the job ``train`` saved for ``root``; the job runs first if it never has."""
    use_utc(spark)
    path = model_path(spark, root, train.__name__)
    try:
        return encoding.load_model(path)
    except AnalysisException:
        log.info("no model at %s yet; training one", path)
    train(spark, root)
    return encoding.load_model(path)


def _train_evaluate(rows: DataFrame, model_path: str, settings: model.BoosterSettings):
    split = sampling.with_split(rows, [ROW_KEY], TRAIN_FRACTION).persist()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    fitted = model.train_and_save(train, model_path, settings)
    metrics = model.evaluate(fitted, test)
    n_train = train.select(F.count(F.lit(1))).scalar()
    return metrics.select(
        n_train.alias("n_train"), F.col("n").alias("n_test"), "rmse", "r2", "mae"
    ), split


def delay_model_training(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    settings: model.BoosterSettings = model.BoosterSettings(),
) -> DataFrame:
    """Split labelled rows 80/20, fit encoder and booster on train, report test metrics, save."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "delay_model")
    rows = write_snapshot(_time_rows(spark, root), f"{run}/model_features_time")
    path = model_path(spark, root, "delay_model_training", work_dir)
    metrics, split = _train_evaluate(rows, path, settings)
    result = write_snapshot(metrics, f"{run}/metrics")
    split.unpersist()
    return result


def model_scores_reload(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    settings: model.BoosterSettings = model.BoosterSettings(),
) -> DataFrame:
    """Score the flights after the gold mark with a new model and with the same model as saved.

    Both scores of a flight must be equal, or a later session would forecast differently.
    """
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "scores_reload")
    rows = write_snapshot(_time_rows(spark, root), f"{run}/model_features_time")
    train = sampling.with_split(rows, [ROW_KEY], TRAIN_FRACTION).where(F.col("split") == "train")
    path = model_path(spark, root, "delay_model_training", work_dir)
    fitted = model.train_and_save(train, path, settings)
    landed = typed_from_records(read_table(spark, root, "flight_records"), RECORD_KEYS)
    later = landed.where(F.col("arr_delay").isNotNull() & (F.col("flight_date") > mark_of(read_table(spark, root, "loaded_flights"))))
    scored = features.flight_inputs(later, [*RECORD_KEYS, "arr_delay"])
    for unit, name in ((fitted, "score"), (encoding.load_model(path), "reloaded_score")):
        scored = unit.transform(scored).select(*scored.columns, F.col("prediction").alias(name))
    return write_snapshot(scored.select(*RECORD_KEYS, "arr_delay", "score", "reloaded_score"), f"{run}/scores")


def weekly_model_retrain(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    settings: model.BoosterSettings = model.BoosterSettings(),
) -> DataFrame:
    """The weekly job: extract, clean, time, sample, split, fit, evaluate and save the model."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "weekly_retrain")
    extracted = write_snapshot(labelled_sample(spark, root), f"{run}/model_features")
    cleaned = write_snapshot(features.cast_delays(extracted), f"{run}/model_features_cleaned")
    timed = write_snapshot(features.with_clock_features(cleaned), f"{run}/model_features_time")
    sampled = write_snapshot(
        sampling.downsample_large(timed, [ROW_KEY], DOWNSAMPLE_THRESHOLD), f"{run}/model_features_sampled"
    )
    n_sampled = sampled.select(F.count(F.lit(1))).scalar()
    path = model_path(spark, root, "weekly_model_retrain", work_dir)
    metrics, split = _train_evaluate(sampled, path, settings)
    result = write_snapshot(metrics.select(n_sampled.alias("n_sampled"), "*"), f"{run}/metrics")
    split.unpersist()
    return result


def route_aware_retrain(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    settings: model.BoosterSettings = model.BoosterSettings(),
) -> DataFrame:
    """Fit the delay model with and without each route's earlier delays, and compare both on the same test rows.

    Both are saved once both are fitted, so a run that fails leaves the pair before in use.
    """
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "route_aware_retrain")
    typed = typed_from_gold_text(read_table(spark, root, "loaded_flights"))
    rows = write_snapshot(features.with_route_delays(_time_rows(spark, root), typed), f"{run}/model_features_route")
    split = sampling.with_split(rows, [ROW_KEY], TRAIN_FRACTION).persist()
    train, test = (split.where(F.col("split") == side) for side in ("train", "test"))
    inputs = {"plain": [], "route": features.ROUTE_DELAYS}
    units = model.side_by_side([partial(model.fit_delay_model, train, settings, delays) for delays in inputs.values()])
    fitted = dict(zip(inputs, units))
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count("lag_mean_delay").alias("with_history"))
    reports = [model.evaluate(unit, test).crossJoin(sizes).withColumn("model", F.lit(name)) for name, unit in fitted.items()]
    both = reports[0].union(reports[1]).select("model", "n_train", F.col("n").alias("n_test"), "with_history", "rmse", "mae", "r2")
    result = write_snapshot(both, f"{run}/metrics")
    for name, unit in fitted.items():
        encoding.save_model(unit, model_path(spark, root, f"route_aware_retrain_{name}", f"{work_dir}/{name}" if work_dir else None))
    split.unpersist()
    return result


def delay_model_backtest(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    settings: model.BoosterSettings = model.BoosterSettings(),
    gap_days: int = 9,
) -> DataFrame:
    """Per month, the errors of a model that knows only flights at least ``gap_days`` before it.

    Forecasts look eight days ahead and history ends the day before, so this is
    how the model does in use.  Months without earlier flights are left out.
    The models are not saved; those in use stay.
    """
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "backtest")
    timed = features.with_clock_features(features.cast_delays(_labelled_text(spark, root)))
    dated = timed.withColumn("flown_on", flight_date_of("flight_date")).where("flown_on IS NOT NULL")
    rows = write_snapshot(dated.withColumn("month_start", F.trunc("flown_on", "month")), f"{run}/model_features_time")
    days = rows.groupBy("month_start").agg(F.min("flown_on").alias("first_day")).orderBy("month_start").collect()
    known_until = {r.month_start: r.month_start - dt.timedelta(days=gap_days) for r in days}
    months = [month for month, last in known_until.items() if days[0].first_day <= last]

    def test(month: dt.date) -> DataFrame:
        train = rows.where(F.col("flown_on") <= F.lit(known_until[month]))
        later = rows.where(F.col("month_start") == F.lit(month))
        errors = model.compare_with_mean(model.fit_delay_model(train, settings), train, later)
        return write_snapshot(errors.select(F.lit(month).alias("month_start"), "*"), f"{run}/errors/{month}")

    reports = model.side_by_side([partial(test, month) for month in months])
    return reduce(DataFrame.unionByName, reports, spark.createDataFrame([], BACKTEST))


def target_encoded_retrain(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    settings: model.BoosterSettings = model.BoosterSettings(),
) -> DataFrame:
    """Fit the delay model on the mean delays of airlines and airports, and compare it with the one-hot model.

    Returns every labelled row with its means, and on test rows both scores.
    Errors of both models go to the run's ``metrics``; both are saved once both are fitted.
    """
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "target_encoded_retrain")
    rows = _time_rows(spark, root).withColumns({c: F.expr(encoding.category_key_sql(c)) for c in CATEGORY_COLUMNS})
    drawn = target_encoding.with_folds(sampling.with_split(rows, [ROW_KEY], TRAIN_FRACTION), ROW_KEY)
    split = write_snapshot(drawn, f"{run}/model_features_split")
    train, test = (split.where(F.col("split") == side) for side in ("train", "test"))
    numbering = target_encoding.number_categories(train)
    numbered = numbering.transform(train)
    encoded = write_snapshot(target_encoding.out_of_fold_means(numbered), f"{run}/model_features_means")
    one_hot, on_means = model.side_by_side(
        [partial(model.fit_delay_model, train, settings), partial(target_encoding.fit_on_means, encoded, settings)]
    )
    fitted = {"one_hot": one_hot, "target": target_encoding.whole_model(numbering, numbered, on_means)}
    shown = ["split", target_encoding.FOLD, *CATEGORY_COLUMNS, "arr_delay"]
    means = list(target_encoding.MEANS.values())
    scored = one_hot.transform(test).select(*test.columns, F.col("prediction").alias("one_hot_score"))
    scored = fitted["target"].transform(scored).select(*shown, *means, "one_hot_score", F.col("prediction").alias("target_score"))
    scored = write_snapshot(scored, f"{run}/scores")
    errors = [error_metrics(scored, "arr_delay", f"{name}_score").withColumn("model", F.lit(name)) for name in fitted]
    for r in write_snapshot(errors[0].unionByName(errors[1]), f"{run}/metrics").collect():
        log.info("%s model: rmse %s, mae %s, r2 %s on %d test rows", r.model, r.rmse, r.mae, r.r2, r.n)
    for name, unit in fitted.items():
        encoding.save_model(unit, model_path(spark, root, f"target_encoded_retrain_{name}", f"{work_dir}/{name}" if work_dir else None))
    return encoded.select(*shown, *means).unionByName(scored, allowMissingColumns=True)


def route_lag_delay(spark: SparkSession, root: str, gap_days: int = 9) -> DataFrame:
    """Per route and day, the mean arrival delay of the latest day at least ``gap_days`` back."""
    use_utc(spark)
    typed = typed_from_gold_text(read_table(spark, root, "loaded_flights"))
    return features.route_lag_delay(typed, gap_days)


def route_rolling_delay(spark: SparkSession, root: str, days_back: int = 7, gap_days: int = 9) -> DataFrame:
    """Per route and day, the mean arrival delay over the week ending ``gap_days`` earlier."""
    use_utc(spark)
    typed = typed_from_gold_text(read_table(spark, root, "loaded_flights"))
    return features.route_rolling_delay(typed, days_back, gap_days)


def route_delay_features(spark: SparkSession, root: str, days_back: int = 7, gap_days: int = 9) -> DataFrame:
    """Labelled gold flights with their route's lag and rolling delay features attached."""
    use_utc(spark)
    typed = typed_from_gold_text(read_table(spark, root, "loaded_flights"))
    return features.route_delay_features(typed, days_back, gap_days)
