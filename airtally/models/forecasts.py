"""Forecasts for the week that starts at a cutoff.

Both models train on rolling forecast origins one or more weeks before the cutoff. The week after
each origin supplies the label, so no data leaks from past the cutoff. A single aggregation builds
both the training examples and the rows to predict, which have `weeks_back` 0.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize, materialize_with_metrics
from airtally.functions.keys import all_not_null
from airtally.functions.times import DAY, WEEK, floor_div, to_micros, micros_between
from airtally.operators.keyed import skew_safe_join
from airtally.records import RADIO_SONG_KEY, SONG_KEY
from airtally.session import cached, get_shuffle_partitions, scale_shuffle_partitions

# Maps each period to its lag in weeks from the target week and the play count column to sum.
_PERIODS = {
    "next_week": (0, "plays"),
    "last_days": (1, "late_plays"),
    "week_1": (1, "plays"),
    "week_2": (2, "plays"),
    "week_3": (3, "plays"),
    "week_4": (4, "plays"),
}
_RECENT_DAYS = 3
_WEEKS = ["week_1", "week_2", "week_3", "week_4"]
_HISTORY_COLUMNS = ["last_days", *_WEEKS]
_SCOPES = {"song": SONG_KEY, "radio": ("radio",)}


def forecast_plays(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return baseline, predicted and actual plays for each song aired in the last four weeks.

    The baseline is the four-week average. A regression over all weeks before the cutoff learns the
    deviation from it. A square-root transform stabilises the variance so that a few hits do not
    dominate the fit, and the squared prediction estimates the median, which minimises absolute
    error. With fewer training examples, the prediction shrinks further towards the baseline.
    """
    baseline = _recent_plays() / len(_WEEKS)
    with scale_shuffle_partitions(events):
        counts = materialize(_count_plays_by_period(events, SONG_KEY, cutoff))
    examples, metrics = materialize_with_metrics(
        skew_safe_join(counts, _compute_completeness_weights(counts), ["weeks_back"]),
        known=F.sum(F.when(_is_labelled(), F.col("weight"))),
    )
    predicted = baseline
    if metrics["known"]:
        features = [F.sqrt(period) for period in _HISTORY_COLUMNS]
        sqrt_plays = _fit_glm(
            "gaussian", examples, features, F.sqrt("next_week"), F.col("weight")
        )
        model_weight = metrics["known"] / (metrics["known"] + len(features))
        blended = round(model_weight, 6) * (sqrt_plays - F.sqrt(baseline)) + F.sqrt(
            baseline
        )
        predicted = F.pow(F.greatest(blended, F.lit(0.0)), 2)
    return examples.filter(~_is_labelled()).select(
        *SONG_KEY,
        baseline.alias("baseline_plays"),
        predicted.alias("predicted_plays"),
        F.col("next_week").alias("actual_plays"),
    )


def predict_drops(
    events: DataFrame, cutoff: datetime, training_weeks: int = 3
) -> DataFrame:
    """Predict the probability that a station drops each song it played in the last week.

    Fits a logistic regression on the song's history on the station, its trend across all stations
    and the station's own activity. Falls back to the smoothed drop rate if either class is missing.
    Training examples are limited to the playlists of the last `training_weeks` weeks.
    """
    recent_events = events.filter(
        F.col("aired_at") >= cutoff - (training_weeks + len(_WEEKS)) * WEEK
    )
    dropped = F.col("next_week") == 0
    with scale_shuffle_partitions(recent_events):
        counts = _count_plays_by_period(recent_events, RADIO_SONG_KEY, cutoff)
        counts = materialize(counts.filter(F.col("weeks_back") <= training_weeks))
        examples = counts.filter(F.col("week_1") > 0)
        for scope, keys in _SCOPES.items():
            examples = skew_safe_join(
                examples, _compute_trend(counts, scope, keys), [*keys, "weeks_back"]
            )
        examples, metrics = materialize_with_metrics(
            examples,
            known=F.count_if(_is_labelled()),
            drops=F.count_if(_is_labelled() & dropped),
        )
    probability = F.lit((metrics["drops"] + 1) / (metrics["known"] + 2))
    if 0 < metrics["drops"] < metrics["known"]:
        log_odds = _fit_glm(
            "binomial", examples, _churn_features(), dropped, F.lit(1.0)
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return examples.filter(~_is_labelled()).select(
        *RADIO_SONG_KEY,
        F.col("week_1").alias("recent_plays"),
        probability.alias("drop_probability"),
        dropped.alias("dropped"),
    )


def _is_labelled() -> Column:
    return F.col("weeks_back") > 0


def _count_plays_by_period(
    events: DataFrame, keys: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Count plays in each period and days since the last play, per key and `weeks_back`."""
    day = floor_div(micros_between(F.lit(cutoff), "aired_at"), to_micros(DAY))
    weekly_counts = (
        events.filter(all_not_null(*keys) & (F.col("aired_at") < cutoff + WEEK))
        .groupBy(*keys, (-floor_div(day, 7)).alias("own_view"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.pmod(day, F.lit(7)) >= 7 - _RECENT_DAYS).alias("late_plays"),
            F.max(day).alias("last_day"),
        )
    )
    # Each week is the target for one forecast origin and a lag feature for the next four.
    target_origin = F.col("own_view")
    origins = F.explode(
        F.sequence(F.greatest(target_origin - len(_WEEKS), F.lit(0)), target_origin)
    )
    lag = target_origin - F.col("weeks_back")
    last_day = F.col("last_day") + 7 * F.col("weeks_back")
    return (
        # Repartition by key before exploding so that the exploded rows need no shuffle.
        weekly_counts.repartition(get_shuffle_partitions(events), *keys)
        .withColumn("weeks_back", origins)
        .groupBy(*keys, "weeks_back")
        .agg(
            (-1 - F.max(F.when(lag > 0, last_day))).alias("days_idle"),
            *(
                F.sum(
                    F.when(lag == period_lag, F.col(count_column)).otherwise(0)
                ).alias(period)
                for period, (period_lag, count_column) in _PERIODS.items()
            ),
        )
        .filter(_recent_plays() > 0)
    )


def _compute_completeness_weights(counts: DataFrame) -> DataFrame:
    """Compute a `weight` per `weeks_back`, near 0 if the archive lacks any of its five weeks.

    Every song looks new at the start of the archive, and the model must not learn that as a trend.
    """
    totals = [F.sum(week) + 1 for week in ("next_week", *_WEEKS)]
    return counts.groupBy("weeks_back").agg(
        (F.least(*totals) / F.greatest(*totals)).alias("weight")
    )


def _recent_plays() -> Column:
    return sum(F.col(week) for week in _WEEKS)


def _compute_trend(counts: DataFrame, scope: str, keys: Sequence[str]) -> DataFrame:
    """Compute plays, playlist entries and last week's churn rate per song or station."""
    is_listed = F.col("week_1") > 0
    was_listed = F.col("week_2") > 0
    churn = (F.count_if(was_listed & ~is_listed) + 1) / (F.count_if(was_listed) + 2)
    return counts.groupBy(*keys, "weeks_back").agg(
        *(F.sum(period).alias(f"{scope}_{period}") for period in _HISTORY_COLUMNS),
        F.count_if(is_listed).alias(f"{scope}_entries"),
        churn.alias(f"{scope}_churn"),
    )


def _churn_features() -> list[Column]:
    plays_overdue = F.col("days_idle") * F.col("week_1") / 7
    trends = [
        f"{scope}_{name}"
        for scope in _SCOPES
        for name in (*_HISTORY_COLUMNS, "entries")
    ]
    count_features = [
        *_HISTORY_COLUMNS,
        _recent_plays(),
        "days_idle",
        plays_overdue,
        *trends,
    ]
    return [
        *map(F.log1p, count_features),
        *(F.col(f"{scope}_churn") for scope in _SCOPES),
    ]


def _fit_glm(
    family: str,
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> Column:
    """Fit a GLM on the labelled examples and return its linear predictor as a column expression.

    Coefficients are rounded so that summation order across tasks does not affect predictions.
    """
    training = examples.filter(_is_labelled()).select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    with cached(training):
        estimator = GeneralizedLinearRegression(
            family=family, regParam=1e-4, weightCol="weight"
        )
        model = estimator.fit(training)
    coefficients = [round(float(coefficient), 6) for coefficient in model.coefficients]
    terms = (
        coefficient * feature for coefficient, feature in zip(coefficients, features)
    )
    return sum(terms, F.lit(round(model.intercept, 6)))
