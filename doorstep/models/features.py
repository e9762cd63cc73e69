"""Feature encoding: standardise numeric features and one-hot encode categorical ones, dropping the first level.

Both encodings are fitted on one DataFrame and can be applied to any other. Null numeric values are imputed with the
mean; null or unseen levels encode as all zeros. No row is ever dropped.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    spark_partition_id,
    when,
)

from doorstep.functions.columns import named_struct
from doorstep.operators.ordered import with_running_totals
from doorstep.operators.skew import lookup_summary
from doorstep.sources.scratch import materialize

# Merging partial variances gives a constant column a standard deviation of about this size, relative to its mean.
_ZERO_VARIANCE_TOLERANCE = 1e-12

# Longer vectors stay sparse, so that the per-row cost does not grow with cardinality.
_MAX_DENSE_ENTRIES = 128


@dataclass(frozen=True)
class FeatureSet:
    """Numeric features as a mapping from name to SQL expression, and categorical column names."""

    numeric: Mapping[str, str]
    categorical: Sequence[str]

    def without(self, *names: str) -> FeatureSet:
        return FeatureSet(
            {
                name: expression
                for name, expression in self.numeric.items()
                if name not in names
            },
            tuple(name for name in self.categorical if name not in names),
        )


_NUMERIC_COLUMNS = (
    "order_value_inr",
    "cart_value",
    "discount_amount",
    "shipping_fee",
    "delivery_distance_km",
    "delivery_attempts",
    "user_tenure_days",
    "historical_orders",
    "historical_rto_count",
    "historical_rto_rate",
    "customer_lifetime_value",
    "previous_cod_orders",
    "previous_cod_rtos",
)
_CALENDAR_FEATURES = {
    "order_hour": "hour(order_date)",
    "order_dow": "weekday(order_date)",
}

# The inputs of the order risk models.
ORDER_FEATURES = FeatureSet(
    numeric={name: name for name in _NUMERIC_COLUMNS} | _CALENDAR_FEATURES,
    categorical=(
        "city_tier",
        "item_category",
        "payment_method",
        "time_of_day",
        "device_os",
        "seller_type",
        "warehouse_zone",
        "new_vs_returning_user",
    ),
)

# The number of delivery attempts is unknown at prediction time, so production models must exclude it to avoid leakage.
PRE_DELIVERY_FEATURES = ORDER_FEATURES.without("delivery_attempts")


def fit_scaling_expressions(
    df: DataFrame, numeric: Mapping[str, str]
) -> dict[str, str]:
    """Return a SQL expression per numeric feature that standardises it by its mean and standard deviation in ``df``.

    Per-partition moments are merged with exact summation, so the result is bit-identical in any task completion order.
    """
    double_exprs = {
        name: f"cast({expression} as double)" for name, expression in numeric.items()
    }
    moments = (
        f"array(count({x}), avg({x}), var_pop({x})) as {name}"
        for name, x in double_exprs.items()
    )
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(*map(expr, moments)).collect()
    )
    scaling = dict.fromkeys(double_exprs, "0D")
    for name, double_expr in double_exprs.items():
        if stats := [
            partition[name] for partition in partition_stats if partition[name][0]
        ]:
            total_count = sum(count for count, _, _ in stats)
            mean = (
                math.fsum(count * average for count, average, _ in stats) / total_count
            )
            sum_squares = math.fsum(
                count * (variance + (average - mean) ** 2)
                for count, average, variance in stats
            )
            stddev = math.sqrt(sum_squares / total_count)
            scale = stddev if stddev > abs(mean) * _ZERO_VARIANCE_TOLERANCE else 1.0
            scaling[name] = f"coalesce(({double_expr} - ({mean!r}D)) / {scale!r}D, 0D)"
    return scaling


def standardize(
    orders: DataFrame, learn_from: DataFrame, features: FeatureSet = ORDER_FEATURES
) -> DataFrame:
    """Return ``order_id`` and one standardised column per numeric feature."""
    scaling = fit_scaling_expressions(learn_from, features.numeric)
    return orders.select(
        "order_id",
        *(expr(expression).alias(name) for name, expression in scaling.items()),
    )


def _explode_levels(categorical: Sequence[str]) -> Column:
    levels = (
        named_struct(position=position, value=col(name))
        for position, name in enumerate(categorical)
    )
    return explode(array(*levels)).alias("level")


def _get_distinct_levels(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    return (
        df.select(_explode_levels(categorical))
        .filter("level.value is not null")
        .distinct()
    )


def fit_one_hot_index(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Return one row per indicator: ``level`` (column position and value), ``feature`` name and ``feature_index``."""
    position = col("level.position")
    value = col("level.value")
    levels = materialize(_get_distinct_levels(df, categorical))
    baselines = levels.agg(
        array(
            *(
                F.min(when(position == index, value))
                for index in range(len(categorical))
            )
        )
    )
    indicators = levels.filter(value != baselines.scalar()[position]).withColumn(
        "place", lit(1)
    )
    return with_running_totals(indicators, [], ["level"], ["place"]).select(
        "level",
        (col("running_place") - 1).cast("int").alias("feature_index"),
        concat_ws("_", lit(list(categorical))[position], value).alias("feature"),
    )


def one_hot_encode(
    orders: DataFrame, learn_from: DataFrame, features: FeatureSet = ORDER_FEATURES
) -> DataFrame:
    """One-hot encode orders in sparse form, with one row per order and active indicator."""
    indicators = fit_one_hot_index(learn_from, features.categorical)
    levels = orders.select("order_id", _explode_levels(features.categorical))
    return lookup_summary(
        levels, indicators, "level", spread_by="order_id", how="inner"
    ).drop("level")


def apply_stages(stages: Sequence[Transformer], df: DataFrame) -> DataFrame:
    """Apply an encoder's stages and any downstream ones, building short vectors densely in a single expression.

    The values are unchanged. This avoids an intermediate vector per categorical column, and a sparse index search
    for every feature that a tree reads.
    """
    one_hot_cols: dict[str, tuple[str, int]] = {}
    for stage in stages:
        if isinstance(stage, OneHotEncoderModel):
            counts = (size - 1 for size in stage.categorySizes)
            one_hot_cols = dict(
                zip(stage.getOutputCols(), zip(stage.getInputCols(), counts))
            )
        dense = (
            _build_dense_vector(stage.getInputCols(), one_hot_cols)
            if isinstance(stage, VectorAssembler)
            else None
        )
        df = (
            stage.transform(df)
            if dense is None
            else df.withColumn(stage.getOutputCol(), dense)
        )
    return df


def _build_dense_vector(
    input_cols: Sequence[str], one_hot_cols: Mapping[str, tuple[str, int]]
) -> Column | None:
    """Assemble a dense vector, or return None if it is empty or too long. Fails on NaN, like ``VectorAssembler``."""
    entries = []
    for input_col in input_cols:
        if input_col in one_hot_cols:
            index_col, count = one_hot_cols[input_col]
            entries += (f"double({index_col} = {level}D)" for level in range(count))
        else:
            entries.append(
                f"nanvl({input_col}, double(raise_error('Encountered NaN in {input_col}')))"
            )
    return (
        array_to_vector(expr(f"array({', '.join(entries)})"))
        if 0 < len(entries) <= _MAX_DENSE_ENTRIES
        else None
    )


class ModelInput(NamedTuple):
    """One entry of the feature vector: its name and its source feature or column."""

    name: str
    source: str


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted encoder that builds the ``features`` vector at a per-row cost independent of cardinality.

    It uses only built-in pipeline stages, so a saved model includes its levels and loads without this package. The
    ``coding`` stages scale numeric features and index categorical ones; ``assembly`` builds the sparse vector.
    """

    inputs: tuple[ModelInput, ...]
    indicator_counts: Mapping[str, int]
    coding: tuple[Transformer, ...]
    assembly: tuple[Transformer, ...]

    @classmethod
    def learn(cls, df: DataFrame, features: FeatureSet) -> FeatureEncoder:
        columns = {
            f"_input_{name}": scaled
            for name, scaled in fit_scaling_expressions(df, features.numeric).items()
        }
        min_max_exprs = (
            array(F.min(name), F.max(name)).alias(name) for name in features.categorical
        )
        # Fitting the levels takes two passes, and both need only the distinct combinations.
        combinations = materialize(df.select(*features.categorical).distinct())
        min_max = combinations.agg(F.count("*"), *min_max_exprs).first()
        non_constant_cols = [
            name for name in features.categorical if len(set(min_max[name])) > 1
        ]
        for name in non_constant_cols:
            # The first level comes from the data, so embed it in the SQL as a hex literal, which needs no escaping.
            columns[f"_level_{name}"] = (
                f"'{name}_' || nullif({name}, string(X'{min_max[name][0].encode().hex()}'))"
            )
        projection = ", ".join(
            f"{expression} as {name}" for name, expression in columns.items()
        )
        coding, assembly, levels = (
            [SQLTransformer(statement=f"select *, {projection} from __THIS__")],
            [],
            {},
        )
        if non_constant_cols:
            level_cols, index_cols, vector_cols = (
                [f"_{prefix}_{name}" for name in non_constant_cols]
                for prefix in ("level", "number", "input")
            )
            # Null and unseen levels get the last index, which the one-hot stage drops.
            indexer = StringIndexer(
                inputCols=level_cols, outputCols=index_cols, handleInvalid="keep"
            )
            observed_levels = combinations.selectExpr(
                *(f"{columns[name]} as {name}" for name in level_cols)
            )
            coding.append(
                indexer.setStringOrderType("alphabetAsc").fit(observed_levels)
            )
            one_hot_encoder = OneHotEncoder(
                inputCols=index_cols, outputCols=vector_cols
            )
            assembly.append(one_hot_encoder.fit(PipelineModel(coding).transform(df)))
            levels = dict(zip(non_constant_cols, coding[1].labelsArray))
        input_cols = [
            f"_input_{name}" for name in (*features.numeric, *non_constant_cols)
        ]
        assembly.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
        inputs = [ModelInput(name, name) for name in features.numeric]
        inputs += [
            ModelInput(level, name)
            for name in non_constant_cols
            for level in levels[name]
        ]
        return cls(
            tuple(inputs),
            {name: len(levels[name]) for name in non_constant_cols},
            tuple(coding),
            tuple(assembly),
        )

    @property
    def names(self) -> list[str]:
        return [entry.name for entry in self.inputs]

    @property
    def sources(self) -> list[str]:
        return list(dict.fromkeys(entry.source for entry in self.inputs))

    def stages(self) -> list[Transformer]:
        return [*self.coding, *self.assembly]

    def transform(self, df: DataFrame) -> DataFrame:
        return apply_stages(self.stages(), df).select(*df.columns, "features")

    def coded(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select the scaled value or level index of each of the ``sources``, followed by ``extra_cols``."""
        prefixes = {
            name: "number" if name in self.indicator_counts else "input"
            for name in self.sources
        }
        columns = (
            col(f"_{prefix}_{name}").alias(name) for name, prefix in prefixes.items()
        )
        return (
            PipelineModel(list(self.coding)).transform(df).select(*columns, *extra_cols)
        )

    def with_entries(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as arrays of indices (``places``) and ``values``, with one element per source."""
        indices, values, offset = [], [], 0
        for name in self.sources:
            count = self.indicator_counts.get(name)
            indices.append(
                f"{offset} + least(int(_number_{name}), {count - 1})"
                if count
                else str(offset)
            )
            values.append(
                f"double(_number_{name} < {count})" if count else f"_input_{name}"
            )
            offset += count or 1
        arrays = (
            f"array({', '.join(indices)}) as places",
            f"array({', '.join(values)}) as values",
        )
        return (
            PipelineModel(list(self.coding))
            .transform(df)
            .select(*df.columns, *map(expr, arrays))
        )
