"""Model feature definitions and feature statistics computed from the training data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.operators.reshape import explode_variants, union_all
from ridetide.operators.statistics import exact_quantiles, value_counts
from ridetide.runtime import stage
from ridetide.schemas import require_columns

TARGET = "total_rentals"

# Models store every category, so high-cardinality features such as free text are rejected.
MAX_CATEGORIES = 1000


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric columns, used as is, and categorical columns, which are one-hot encoded."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """All input columns, deduplicated."""
        return _unique(*self.numeric, *self.categorical)

    def __or__(self, other: "FeatureSet") -> "FeatureSet":
        return FeatureSet(
            _unique(*self.numeric, *other.numeric),
            _unique(*self.categorical, *other.categorical),
        )


def _unique(*names: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(names))


# The input columns of the two models.
BASELINE_FEATURES = FeatureSet(
    ("temp", "hour_of_day", "atemp"), ("season", "workingday")
)
FOREST_FEATURES = FeatureSet(
    (
        "temp",
        "atemp",
        "rhum",
        "wspd",
        "hour_of_day",
        "day_of_week",
        "is_weekend",
        "holiday",
        "workingday",
    ),
    ("season", "time_of_day"),
)
ALL_FEATURES = FOREST_FEATURES | BASELINE_FEATURES
_CALENDAR_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "holiday",
    "workingday",
)


def require_training_columns(hourly: DataFrame) -> None:
    """Raise an error listing any missing time, feature or target columns."""
    require_columns(
        hourly, ("hour", *ALL_FEATURES.columns, TARGET), "the training data"
    )


def validate_category_cardinality(hourly: DataFrame) -> None:
    """Raise if the categorical features have more than ``MAX_CATEGORIES`` distinct combinations."""
    names = ALL_FEATURES.categorical
    if (cardinality := hourly.select(*names).distinct().count()) > MAX_CATEGORIES:
        raise InputError(
            f"Too many categories: {', '.join(names)} combine in {cardinality} ways"
        )


def numeric_feature(name: str) -> Column:
    """Cast a numeric feature to double, replacing NaN with null."""
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def feature_counts(train: DataFrame) -> DataFrame:
    """Compute and stage the :func:`value_counts` of all numeric features, including nulls.

    Medians and split points are both derived from these counts without another scan. The calendar
    features have few distinct combinations, so they are pre-aggregated before being unpivoted.
    """
    weather_features = [
        name for name in ALL_FEATURES.numeric if name not in _CALENDAR_FEATURES
    ]
    calendar_counts = train.groupBy(*_CALENDAR_FEATURES).count()
    counts = (
        value_counts(train, weather_features, with_nulls=True),
        value_counts(
            calendar_counts, _CALENDAR_FEATURES, weight="count", with_nulls=True
        ),
    )
    return stage(union_all(counts), "feature-values")


def compute_fill_values(
    train: DataFrame, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Compute each feature's imputation value and the categories to one-hot encode.

    Numeric features use the exact ``median``; categorical features use the ``most_frequent`` value.
    """
    counts = value_counts(train, features.numeric).withColumnRenamed(
        "column_name", "feature"
    )
    medians = exact_quantiles(counts, ["feature"], {"median": 0.5}, few_keys=True)
    null_counts = train.agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in features.numeric)
    )
    numeric = (
        null_counts.select(
            explode_variants(
                "feature", {n: {"null_rows": F.col(n)} for n in null_counts.columns}
            )
        )
        .join(F.broadcast(medians), "feature", "left")
        .select(F.lit("numeric").alias("kind"), "feature", "null_rows", "median")
    )
    combinations = train.groupBy(*features.categorical).count()
    categorical = build_vocabularies(combinations, features.categorical)
    return numeric.unionByName(
        categorical.withColumn("kind", F.lit("categorical")), allowMissingColumns=True
    )


def build_vocabularies(
    combinations: DataFrame, categorical: tuple[str, ...], *keys: str
) -> DataFrame:
    """Return the sorted ``categories`` and ``most_frequent`` value per key and feature, as strings.

    ``combinations`` has the row ``count`` for each combination of feature values. Values are
    compared in their original type, and ties resolve to the smallest value.
    """
    value, row_count = F.col("value"), F.col("rows")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-row_count, value)))[
        "value"
    ]
    return union_all(
        combinations.groupBy(*keys, F.col(name).alias("value"))
        .agg(F.sum("count").alias("rows"))
        .groupBy(*keys)
        .agg(
            F.lit(name).alias("feature"),
            F.zeroifnull(F.sum(F.when(value.isNull(), row_count))).alias("null_rows"),
            most_frequent.cast("string").alias("most_frequent"),
            F.sort_array(F.collect_list(value))
            .cast("array<string>")
            .alias("categories"),
        )
        for name in categorical
    )


def audit_requests(
    train: DataFrame, requests: DataFrame, features: FeatureSet
) -> DataFrame:
    """Count the requests with a ``missing`` or ``unfamiliar`` value for each feature.

    A value is unfamiliar if it is outside the training range or is a category unseen in training.
    The models still return predictions for these requests, so they would otherwise go undetected.
    """
    ranges = (
        F.array(F.min(name), F.max(name)).alias(name) for name in features.numeric
    )
    categories = (F.collect_set(name).alias(name) for name in features.categorical)
    domains = train.agg(*ranges, *categories).first()
    in_domain = {name: F.col(name).between(*domains[name]) for name in features.numeric}
    in_domain |= {
        name: F.col(name).isin(domains[name]) for name in features.categorical
    }
    checks = {
        name: {"given": F.isnotnull(name), "known": condition.eqNullSafe(True)}
        for name, condition in in_domain.items()
    }
    return (
        requests.select(explode_variants("feature", checks))
        .groupBy("feature")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("given")).alias("missing"),
            F.count_if(F.col("given") & ~F.col("known")).alias("unfamiliar"),
        )
    )
