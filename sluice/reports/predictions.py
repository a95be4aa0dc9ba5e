"""Learned estimates over silver: hours to close, the chance of missing the due time, and a
short-term volume forecast.

Each model is chosen on a validation window inside its training period (the last two weeks
before the cut-off) against a simple grouped baseline, then refitted on all training rows, so a
model is only used where it beats the baseline it is measured against. Training and scoring run
as distributed pyspark.ml stages and grouped aggregations.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import as_date, elapsed_hours, ntz

CATEGORIES = ["cd_agency", "nm_complaint_type", "nm_descriptor", "nm_location_type", "cd_borough",
              "nm_open_data_channel_type"]
CUTOFF = dt.date(2025, 6, 1)
VALIDATION_DAYS = 14
MAX_HOURS = 8760.0


def with_features(silver: DataFrame) -> DataFrame:
    out = silver
    for c in CATEGORIES:
        out = out.withColumn(f"_{c}", F.coalesce(F.col(c), F.lit("<null>")))
    return out.withColumns({
        "_weekday": F.weekday("dt_created").cast("double"),
        "_hour": F.hour("dt_created").cast("double"),
        "_hours_to_due": F.coalesce(elapsed_hours("dt_created", "dt_due"), F.lit(0.0)),
        # Time allowed until due, in bands that double in width (0-1 h, 1-3 h, 3-7 h, ...).
        "_due_band": F.floor(F.log2(F.lit(1.0) + F.greatest(F.coalesce(elapsed_hours("dt_created", "dt_due"),
                                                                        F.lit(0.0)), F.lit(0.0)))).cast("int"),
    })


def _indexers():
    return StringIndexer(inputCols=[f"_{c}" for c in CATEGORIES], outputCols=[f"_i_{c}" for c in CATEGORIES],
                         handleInvalid="keep")


def _split(rows: DataFrame, cutoff):
    v0 = ntz(as_date(cutoff) - dt.timedelta(days=VALIDATION_DAYS))
    return rows.where(F.col("dt_created") < v0), rows.where(F.col("dt_created") >= v0)


# Hours to close --------------------------------------------------------------------------
def resolution_training_rows(silver: DataFrame, before=CUTOFF) -> DataFrame:
    h = elapsed_hours("dt_created", "dt_closed")
    return with_features(silver.where(F.col("dt_created") < ntz(as_date(before)))).withColumn("label", h).where(
        (F.col("label") >= 0) & (F.col("label") <= MAX_HOURS))


class MedianModel:
    """Median label per (agency, complaint type); the overall median for unseen pairs."""

    keys = ["cd_agency", "nm_complaint_type"]

    def __init__(self, train: DataFrame):
        self.table = train.groupBy(*self.keys).agg(F.percentile_approx("label", 0.5, 10000).alias("_m"))
        self.overall = train.agg(F.percentile_approx("label", 0.5, 10000)).first()[0] or 0.0

    def predict(self, df: DataFrame) -> DataFrame:
        j = df.join(self.table, [df[k].eqNullSafe(self.table[k]) for k in self.keys], "left")
        return j.select(*[df[c] for c in df.columns], F.coalesce(F.col("_m"), F.lit(self.overall)).alias("prediction"))


class BoostedModel:
    """Gradient-boosted trees with absolute loss (they estimate a conditional median). An attribute
    value enters as the mean label of its rows, pulled towards the overall mean, so an attribute may
    have any number of values."""

    def __init__(self, train: DataFrame, iterations: int = 25, depth: int = 5):
        indexed, encoded = [f"_i_{c}" for c in CATEGORIES], [f"_e_{c}" for c in CATEGORIES]
        # The encoder labels its means as categories; as computed columns they are plain numbers.
        numbers = ", ".join(f"0.0D + {c} AS {c}_n" for c in encoded)
        self.model = Pipeline(stages=[
            _indexers(),
            TargetEncoder(inputCols=indexed, outputCols=encoded, labelCol="label", targetType="continuous",
                          smoothing=20.0, handleInvalid="keep"),
            SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"),
            VectorAssembler(inputCols=[f"{c}_n" for c in encoded] + ["_weekday", "_hour"], outputCol="_features"),
            GBTRegressor(featuresCol="_features", labelCol="label", lossType="absolute", maxIter=iterations,
                         maxDepth=depth, seed=7)]).fit(train)

    def predict(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(df)
        return out.select(*[F.col(c) for c in df.columns], F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))


class RefinedMedianModel:
    """Median label per (agency, complaint type) refined by more attributes, each group's median pulled
    towards that of its (agency, complaint type) as if by ``prior`` more rows."""

    def __init__(self, train: DataFrame, extra: list[str], prior: float = 20.0):
        self.keys = ["cd_agency", "nm_complaint_type"] + extra
        self.prior = prior
        self.fallback = MedianModel(train)
        self.table = train.groupBy(*self.keys).agg(F.percentile_approx("label", 0.5, 10000).alias("_fm"),
                                                   F.count(F.lit(1)).alias("_n"))

    def predict(self, df: DataFrame) -> DataFrame:
        base = self.fallback.predict(df).withColumnRenamed("prediction", "_coarse")
        t = self.table.select(*[F.col(k).alias(f"_t_{k}") for k in self.keys], "_fm", "_n")
        j = base.join(t, [base[k].eqNullSafe(t[f"_t_{k}"]) for k in self.keys], "left")
        pulled = (F.col("_n") * F.col("_fm") + self.prior * F.col("_coarse")) / (F.col("_n") + self.prior)
        return j.select(*[base[c] for c in df.columns], F.coalesce(pulled, F.col("_coarse")).alias("prediction"))


REFINEMENTS = [["nm_descriptor"], ["nm_location_type"], ["cd_borough"], ["nm_open_data_channel_type"],
               ["_weekday"], ["_hour"]]


def _mae(model, rows: DataFrame) -> float:
    return model.predict(rows).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0] or 0.0


def _mae_and_error(model, rows: DataFrame) -> tuple[float, float]:
    """The mean absolute error on the rows, and its standard error."""
    off = F.abs(F.col("prediction") - F.col("label"))
    mean, spread, n = model.predict(rows).agg(F.avg(off), F.stddev_pop(off), F.count(off)).first()
    return mean, spread / n ** 0.5


def fit_resolution_model(silver: DataFrame, before=CUTOFF):
    """The simplest model (grouped median, refined medians, boosted trees) whose error on the validation
    window is within one standard error of the lowest, refitted on every training row. A model that is
    ahead only by chance is thus not preferred to the grouped median."""
    train = resolution_training_rows(silver, before).checkpoint()
    fit, valid = _split(train, before)
    if valid.isEmpty() or fit.isEmpty():
        return MedianModel(train)
    candidates = [MedianModel, *[partial(RefinedMedianModel, extra=e) for e in REFINEMENTS], BoostedModel]
    scores = [_mae_and_error(make(fit), valid) for make in candidates]
    limit = sum(min(scores))
    return next(make for make, (mean, _) in zip(candidates, scores) if mean <= limit)(train)


def predict_resolution_hours(silver: DataFrame, before=CUTOFF) -> DataFrame:
    model = fit_resolution_model(silver, before)
    open_rows = with_features(silver.where(F.col("dt_closed").isNull()))
    return model.predict(open_rows).select(S.SILVER_KEY, "dt_created", F.col("prediction").alias("predicted_hours"))


# Late against the due time --------------------------------------------------------------
def overdue_training_rows(silver: DataFrame, before=CUTOFF) -> DataFrame:
    rows = silver.where(F.col("dt_due").isNotNull() & F.col("dt_closed").isNotNull()
                        & (F.col("dt_created") < ntz(as_date(before))))
    return with_features(rows).withColumn("label", (F.col("dt_closed") > F.col("dt_due")).cast("double"))


class RateModel:
    """Late rate per agency code; the overall rate for unseen agencies."""

    def __init__(self, train: DataFrame):
        self.table = train.groupBy("cd_agency").agg(F.avg("label").alias("_p"))
        self.overall = train.agg(F.avg("label")).first()[0] or 0.0

    def predict(self, df: DataFrame) -> DataFrame:
        j = df.join(self.table, df["cd_agency"].eqNullSafe(self.table["cd_agency"]), "left")
        return j.select(*[df[c] for c in df.columns], F.coalesce(F.col("_p"), F.lit(self.overall)).alias("p"))


class LogisticModel:
    """Logistic regression on one-hot attributes, weekday, hour and hours until due."""

    def __init__(self, train: DataFrame):
        cats = [f"_i_{c}" for c in CATEGORIES]
        self.model = Pipeline(stages=[
            _indexers(),
            OneHotEncoder(inputCols=cats + ["_weekday", "_hour"],
                          outputCols=[f"{c}_v" for c in cats] + ["_weekday_v", "_hour_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["_weekday_v", "_hour_v", "_log_due"],
                            outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=100)]).fit(
            self._prep(train))

    @staticmethod
    def _prep(df: DataFrame) -> DataFrame:
        return df.withColumn("_log_due", F.log1p(F.greatest(F.col("_hours_to_due"), F.lit(0.0))))

    def predict(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(self._prep(df))
        p = F.element_at(vector_to_array("probability"), 2)
        return out.select(*[F.col(c) for c in df.columns], p.alias("p"))


class SmoothedRateModel:
    """Late rate per agency refined by more attributes, each group's rate pulled towards its
    agency's rate by ``prior`` pseudo-rows (groups with little data stay near the agency rate)."""

    def __init__(self, train: DataFrame, extra: list[str], prior: float = 20.0):
        self.keys = ["cd_agency"] + extra
        self.prior = prior
        self.fallback = RateModel(train)
        self.table = train.groupBy(*self.keys).agg(F.sum("label").alias("_late"), F.count(F.lit(1)).alias("_n"))

    def predict(self, df: DataFrame) -> DataFrame:
        base = self.fallback.predict(df).withColumnRenamed("p", "_coarse")
        t = self.table.select(*[F.col(k).alias(f"_t_{k}") for k in self.keys], "_late", "_n")
        j = base.join(t, [base[k].eqNullSafe(t[f"_t_{k}"]) for k in self.keys], "left")
        p = (F.coalesce(F.col("_late"), F.lit(0.0)) + F.lit(self.prior) * F.col("_coarse")) / (
            F.coalesce(F.col("_n"), F.lit(0)) + F.lit(self.prior))
        return j.select(*[base[c] for c in df.columns], p.alias("p"))


RATE_REFINEMENTS = [["nm_complaint_type"], ["_due_band"], ["nm_complaint_type", "_due_band"], ["cd_borough"],
                    ["nm_open_data_channel_type"], ["nm_descriptor"]]

EPS = 1e-6


def _log_loss(model, rows: DataFrame) -> float:
    p = F.least(F.greatest(F.col("p"), F.lit(EPS)), F.lit(1 - EPS))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return model.predict(rows).agg(F.avg(ll)).first()[0] or 0.0


def fit_overdue_model(silver: DataFrame, before=CUTOFF):
    train = overdue_training_rows(silver, before).checkpoint()
    fit, valid = _split(train, before)
    if valid.isEmpty() or fit.isEmpty() or fit.select("label").distinct().count() < 2:
        return RateModel(train)
    candidates = [("rate", lambda t: RateModel(t)), ("logistic", lambda t: LogisticModel(t))] + [
        (f"rate+{'+'.join(e)}", (lambda e: lambda t: SmoothedRateModel(t, e))(e)) for e in RATE_REFINEMENTS]
    scores = [(_log_loss(make(fit), valid), i) for i, (_, make) in enumerate(candidates)]
    best = min(scores)[1]
    return candidates[best][1](train)


def predict_overdue(silver: DataFrame, before=CUTOFF) -> DataFrame:
    model = fit_overdue_model(silver, before)
    open_rows = with_features(silver.where(F.col("dt_due").isNotNull() & F.col("dt_closed").isNull()))
    return model.predict(open_rows).select(S.SILVER_KEY, "dt_created", F.col("p").alias("p_late"))


# Volume forecast ---------------------------------------------------------------------------
HORIZON = 14
HISTORY_DAYS = 28
CUTOFF_DAY = dt.date(2025, 6, 25)


def daily_series(silver: DataFrame, days: int = HISTORY_DAYS, today=CUTOFF_DAY) -> tuple[DataFrame, dt.date, dt.date]:
    """Daily request counts per (agency, complaint type) over the last ``days`` days before ``today``, zero days
    included, and the span. Every series of the table is there, also one without recent requests; wrong dates
    from ``today`` on or long ago do not move the span."""
    hi = as_date(today) - dt.timedelta(days=1)
    lo = hi - dt.timedelta(days=days - 1)
    s = silver.where(F.col(S.SILVER_KEY).isNotNull() & F.col("dt_created").isNotNull())
    counts = s.groupBy(F.col("cd_agency").alias("_a"), F.col("nm_complaint_type").alias("_t"),
                       F.to_date("dt_created").alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    series = counts.select(F.col("_a").alias("cd_agency"), F.col("_t").alias("nm_complaint_type")).distinct()
    grid = series.select("*", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    j = grid.join(counts, (F.col("day") == F.col("_d")) & F.col("cd_agency").eqNullSafe(F.col("_a"))
                  & F.col("nm_complaint_type").eqNullSafe(F.col("_t")), "left")
    return j.select("cd_agency", "nm_complaint_type", "day",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("n")), lo, hi


def forecast_from(series: DataFrame, last: dt.date, horizon: int = HORIZON,
                  weekday_weight: float = 0.0, history_days: int = HISTORY_DAYS, stat: str = "mean") -> DataFrame:
    """Next ``horizon`` days after ``last``: a blend of the same weekday's and all days' typical
    count over the last ``history_days`` days. Most series are sparse, so their medians would be zero; means
    add up to the volume to expect."""
    keys = ["cd_agency", "nm_complaint_type"]
    recent = series.where((F.col("day") > F.lit(last - dt.timedelta(days=history_days))) & (F.col("day") <= F.lit(last)))
    typical = F.avg("n") if stat == "mean" else F.percentile("n", 0.5)
    level = recent.groupBy(*keys).agg(typical.alias("_level"))
    by_weekday = recent.groupBy(*keys, F.weekday("day").alias("_w")).agg(typical.alias("_wk"))
    future = level.select(*keys, "_level", F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)),
                                                               F.lit(last + dt.timedelta(days=horizon)))).alias("day"))
    future = future.withColumn("_w", F.weekday("day"))
    cond = [future[k].eqNullSafe(by_weekday[k]) for k in keys] + [future["_w"] == by_weekday["_w"]]
    j = future.join(by_weekday, cond, "left")
    f = (1 - weekday_weight) * F.col("_level") + weekday_weight * F.coalesce(F.col("_wk"), F.col("_level"))
    return j.select(*[future[k] for k in keys], future["day"], f.alias("forecast_requests"))


def forecast_daily_volume(silver: DataFrame, horizon: int = HORIZON, today=CUTOFF_DAY) -> DataFrame:
    """Requests to expect per agency and complaint type on each of the ``horizon`` days from ``today`` on."""
    series, _, last = daily_series(silver, today=today)
    return forecast_from(series, last, horizon)


def backtest_rmse(silver: DataFrame, horizon: int = HORIZON, **method) -> tuple[float, float]:
    """(root mean squared error of the forecast, that of repeating the last week's mean) over the final ``horizon``
    days, forecasting from the days before them. Absolute errors would favour forecasts of zero, since
    most series are empty on most days."""
    series, _, last = daily_series(silver, horizon + max(HISTORY_DAYS, method.get("history_days", 0)))
    cut = last - dt.timedelta(days=horizon)
    fc = forecast_from(series.where(F.col("day") <= F.lit(cut)), cut, horizon, **method)
    actual = series.where(F.col("day") > F.lit(cut))
    keys = ["cd_agency", "nm_complaint_type"]
    last_week = series.where((F.col("day") > F.lit(cut - dt.timedelta(days=7))) & (F.col("day") <= F.lit(cut)))
    naive = last_week.groupBy(*keys).agg(F.avg("n").alias("_naive"))
    a = actual.alias("a")
    j = (a.join(fc.alias("f"), [F.col(f"a.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys + ["day"]], "left")
         .join(naive.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left"))
    error = lambda c: F.sqrt(F.avg((F.coalesce(F.col(c), F.lit(0.0)) - F.col("a.n")) ** 2))
    r = j.agg(error("f.forecast_requests"), error("b._naive")).first()
    return r[0], r[1]
