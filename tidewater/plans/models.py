"""Learned checks on the daily machine log: what an auxiliary boiler should burn, when it moved to
another level, and which days of a vessel are abnormal.

A boiler's rate follows the engine's output and the sea-water temperature alike on all
vessels, from a level of the vessel's own. Everything is fitted from sums that Spark
merges, or by Spark ML; per-vessel steps see one row per day, so the calendar bounds them.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start
from tidewater.operators.consumption import BOILER_MACHINE
from tidewater.session import new_work_dir
from tidewater.sources.tables import Tables

TRAIN_BEFORE = "2026-10-01"
# A month drifts if its residual lies this many standard errors from the vessel's level.
DRIFT_Z = 4.0
# Days that each side of a level change must have.
MIN_DAYS = 14
# Findings before this day train the detector of abnormal days.
LEARN_BEFORE = "2026-11-01"
# An inspected day stands for at most this many days that were not inspected.
MOST_WEIGHT = 50.0
ABNORMAL_SCORE = 0.5
# The standard deviation of a normal distribution with a median absolute deviation of 1, and
# the ratio of the standard errors of its median and its mean.
SPREAD = 1.4826
MEDIAN_ERROR = 1.2533

_VALUES = ["seawater_temperature", "ave_output", "oil_consumption_rate"]


def machine_readings(machine_log: DataFrame) -> DataFrame:
    """Complete readings of the log; one that was logged twice counts once."""
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in _VALUES]
    return machine_log.where(known[0] & known[1] & known[2]).select("imono", "log_date", "machine_id", *_VALUES).distinct()


def fit_boiler_rate(readings: DataFrame, train_before: str = TRAIN_BEFORE) -> tuple[float, float]:
    """What a kW of output and a degree of sea water add to a boiler's rate, by least squares.

    Each vessel has a level of its own, so only the spread around its means counts.
    Without readings that tell the two apart, both are 0.
    """
    t, o, r = _VALUES
    pairs = {"tt": (t, t), "oo": (o, o), "to": (t, o), "tr": (t, r), "or": (o, r)}
    train = readings.where((F.col("machine_id") == BOILER_MACHINE) & (F.col("log_date") < F.lit(train_before).cast("date")))
    vessels = train.groupBy("imono").agg(*[(F.covar_pop(a, b) * F.count("*")).alias(name) for name, (a, b) in pairs.items()])
    s = {name: value or 0.0 for name, value in vessels.agg(*[F.sum(name).alias(name) for name in pairs]).first().asDict().items()}
    scale = s["tt"] * s["oo"] - s["to"] ** 2
    if scale <= 1e-12 * s["tt"] * s["oo"]:
        return 0.0, 0.0
    return (s["or"] * s["tt"] - s["tr"] * s["to"]) / scale, (s["tr"] * s["oo"] - s["or"] * s["to"]) / scale


def _level(rates: tuple[float, float]) -> Column:
    """A boiler reading's rate without the share of output and sea-water temperature."""
    return F.col("oil_consumption_rate") - rates[0] * F.col("ave_output") - rates[1] * F.col("seawater_temperature")


def boiler_rate_drift(machine_log: DataFrame, train_before: str = TRAIN_BEFORE, z: float = DRIFT_Z) -> DataFrame:
    """Per vessel and month: the boiler's mean and expected rate, and whether it drifts from the vessel's level.

    The level is the median over the days before ``train_before``; a vessel without such
    days has neither expectation nor verdict.
    """
    readings = machine_readings(machine_log)
    cutoff = F.lit(train_before).cast("date")
    x = readings.where(F.col("machine_id") == BOILER_MACHINE).withColumn("x", _level(fit_boiler_rate(readings, train_before)))
    levels = x.where(F.col("log_date") < cutoff).groupBy("imono").agg(F.median("x").alias("level"))
    rows = x.join(levels, "imono", "left").withColumn("residual", F.col("x") - F.col("level"))
    spread = rows.where(F.col("log_date") < cutoff).select(F.percentile_approx(F.abs("residual"), 0.5, 10000) * SPREAD).scalar()
    months = rows.groupBy("imono", month_start("log_date").alias("month")).agg(
        F.count("*").alias("readings"), F.avg("oil_consumption_rate").alias("mean_rate"),
        F.avg(F.col("oil_consumption_rate") - F.col("residual")).alias("expected_rate"), F.median("residual").alias("residual"))
    limit = z * MEDIAN_ERROR * spread / F.sqrt("readings")
    return months.select("imono", "month", (F.col("month") >= cutoff).alias("held_out"), "readings", "mean_rate", "expected_rate",
                         "residual", (F.abs("residual") > limit).alias("drifting"))


def boiler_level_change(machine_log: DataFrame, train_before: str = TRAIN_BEFORE, min_days: int = MIN_DAYS) -> DataFrame:
    """The day that best splits each vessel's boiler readings into two levels, and how much the split explains.

    Days are summed up first. Around the vessel's mean, a split's gain follows from the
    sums before it, so every possible day is tried in one pass over the vessel's days.
    """
    readings = machine_readings(machine_log)
    x = readings.where(F.col("machine_id") == BOILER_MACHINE).withColumn("x", _level(fit_boiler_rate(readings, train_before)))
    means = x.groupBy("imono").agg(F.avg("x").alias("mean"), F.count("*").alias("total"), (F.var_pop("x") * F.count("*")).alias("squares"))
    days = x.groupBy("imono", "log_date").agg(F.count("*").alias("n"), F.sum("x").alias("x")).join(means, "imono")
    days = days.withColumn("off", F.col("x") - F.col("n") * F.col("mean"))
    order = Window.partitionBy("imono").orderBy("log_date")
    before, on = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    tried = days.select(
        "imono", "log_date", "mean", "total", "squares", F.sum("n").over(before).alias("n"), F.sum("off").over(before).alias("off"),
        F.count("*").over(before).alias("days_before"), F.count("*").over(on).alias("days_on"))
    left = F.col("total") - F.col("n")
    possible = tried.where((F.col("days_before") >= min_days) & (F.col("days_on") >= min_days)).withColumns({
        "gain": F.col("off") ** 2 * (1 / F.col("n") + 1 / left),
        "level_before": F.col("mean") + F.col("off") / F.col("n"), "level_after": F.col("mean") - F.col("off") / left})
    best = F.max_by(F.struct("log_date", "level_before", "level_after", "gain", "squares"), F.struct("gain", -F.unix_date("log_date")))
    return possible.groupBy("imono").agg(best.alias("b")).select(
        "imono", F.col("b.log_date").alias("changed_on"), "b.level_before", "b.level_after",
        F.when(F.col("b.squares") > 0, F.col("b.gain") / F.col("b.squares")).alias("explained"))


def day_deviations(machine_log: DataFrame, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Per vessel and day: how far its machines are from their usual level, in units of their usual spread.

    The levels are medians over all days of the log, which abnormal days hardly move. A
    machine whose rate never varies has no deviation.
    """
    readings = machine_readings(machine_log)
    level = F.when(F.col("machine_id") == BOILER_MACHINE, _level(fit_boiler_rate(readings, train_before))).otherwise(F.col("oil_consumption_rate"))
    machine = ["imono", "machine_id"]
    x = readings.select(*machine, "log_date", level.alias("x"))
    off = x.join(x.groupBy(*machine).agg(F.median("x").alias("usual")), machine).withColumn("off", F.abs(F.col("x") - F.col("usual")))
    spread = off.groupBy(*machine).agg((F.median("off") * SPREAD).alias("spread"))
    z = off.join(spread, machine).withColumn("z", F.when(F.col("spread") > 0, F.col("off") / F.col("spread")))
    return z.groupBy("imono", "log_date").agg(
        F.count_distinct("machine_id").alias("machines"), F.max_by("machine_id", "z").alias("worst_machine"),
        F.log1p(F.max("z")).alias("largest"), F.log1p(F.avg("z")).alias("typical"))


def findings(inspected_days: DataFrame) -> DataFrame:
    """One finding per inspected vessel-day; undecided days and those with different findings are left out."""
    days = inspected_days.where("abnormal is not null").groupBy("imono", "log_date").agg(
        F.bool_or("abnormal").alias("abnormal"), F.bool_and("abnormal").alias("__all"))
    return days.where(F.col("abnormal") == F.col("__all")).drop("__all")


def _fit(rows: DataFrame, label: str, weight: str | None = None):
    settings = {"weightCol": weight} if weight else {}
    return LogisticRegression(featuresCol="features", labelCol=label, regParam=1e-4, maxIter=50, **settings).fit(rows)


def _chance(model, rows: DataFrame, name: str) -> DataFrame:
    scored = model.setProbabilityCol("__p").transform(rows)
    return scored.withColumn(name, vector_to_array("__p")[1]).drop("__p", "rawPrediction", "prediction")


def abnormal_days(deviations: DataFrame, inspected_days: DataFrame, learn_before: str = LEARN_BEFORE) -> DataFrame:
    """Every vessel-day with the probability that engineers would find it abnormal.

    Suspicious days are inspected far more often than others, so findings alone
    misjudge the rest. A first model learns each day's chance of being inspected; a
    finding then weighs as many days as it stands for, ``MOST_WEIGHT`` at most. Only
    findings before ``learn_before`` are learned from. `stands_for` is that weight, with which the
    later findings measure precision and recall over all days. Days without any
    deviation have no score.
    """
    inspected = findings(inspected_days)
    rows = deviations.join(inspected, ["imono", "log_date"], "left").withColumn("seen", F.col("abnormal").isNotNull().cast("double"))
    known = rows.where("largest is not null")
    assembled = VectorAssembler(inputCols=["largest", "typical", "machines"], outputCol="features").transform(known)
    past = F.col("log_date") < F.lit(learn_before).cast("date")
    chances = _chance(_fit(assembled.where(past), "seen"), assembled, "chance")
    weighed = chances.withColumn("stands_for", F.least(1 / F.col("chance"), F.lit(MOST_WEIGHT)))
    labelled = weighed.where(past & F.col("abnormal").isNotNull()).withColumn("label", F.col("abnormal").cast("double"))
    scored = _chance(_fit(labelled, "label", "stands_for"), weighed, "score")
    return rows.select("imono", "log_date", "machines", "worst_machine", "abnormal").join(
        scored.select("imono", "log_date", "stands_for", "score"), ["imono", "log_date"], "left").select(
        "imono", "log_date", (~past).alias("held_out"), "machines", "worst_machine", "score",
        (F.col("score") >= ABNORMAL_SCORE).alias("anomalous"), F.col("abnormal").alias("finding"), "stands_for")


def detector_accuracy(days: DataFrame) -> DataFrame:
    """Precision and recall of the detector over all held-out days, estimated from the findings among them."""
    known = days.where("held_out and finding is not null and score is not null")
    both = F.sum(F.when(F.col("anomalous") & F.col("finding"), F.col("stands_for")).otherwise(0.0))
    return known.agg(F.count("*").alias("findings"),
                     F.try_divide(both, F.sum(F.when(F.col("anomalous"), F.col("stands_for")))).alias("precision"),
                     F.try_divide(both, F.sum(F.when(F.col("finding"), F.col("stands_for")))).alias("recall"))


# ---------------------------------------------------- (spark, root) entries

def run_boiler_rate_model(spark: SparkSession, root: str) -> DataFrame:
    return boiler_rate_drift(Tables(spark, root).machine_log)


def run_boiler_level_change(spark: SparkSession, root: str) -> DataFrame:
    return boiler_level_change(Tables(spark, root).machine_log)


def run_consumption_anomaly_detector(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all vessel-days; their deviations are stored first, since both models read them again and again."""
    t = Tables(spark, root)
    path = new_work_dir(spark, "day_deviations")
    day_deviations(t.machine_log).write.parquet(path)
    return abnormal_days(spark.read.parquet(path), t.inspected_days)
