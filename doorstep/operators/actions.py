"""Compute each intervention's expected profit and select the best, using column expressions with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from doorstep.functions.columns import (
    explode_records,
    first_match,
    is_true,
    named_struct,
)
from doorstep.functions.economics import (
    COD_RESTRICTION,
    HARSH_ACTIONS,
    NO_FRICTION,
    DEFAULT_ECONOMICS,
    Economics,
)

# Profits within this tolerance are treated as tied, to allow for floating-point error.
TIE_TOLERANCE = 1e-9


def meets_cutoff(value: Column, cutoff: float | None) -> Column:
    """Return whether ``value`` is at or above ``cutoff``, or false if either is null."""
    return is_true(value >= lit(cutoff).cast("double"))


class ActionProfitModel:
    """Adds one expected-profit column per action, and builds the expressions that choose among them."""

    def __init__(self, economics: Economics = DEFAULT_ECONOMICS) -> None:
        self.economics = economics
        self.columns = {
            action.name: f"_profit_{action.name}" for action in economics.actions
        }

    @property
    def every_action(self) -> list[str]:
        return list(self.columns)

    @property
    def without_restriction(self) -> list[str]:
        """Actions that a risk score alone can trigger at checkout; restricting COD requires a history of refusals."""
        return [name for name in self.columns if name != COD_RESTRICTION]

    def attach(self, df: DataFrame, probability: Column) -> DataFrame:
        """Add expected-profit columns based on ``order_value_inr``; a null value or probability gives null profits."""
        economics = self.economics
        order_value = col("order_value_inr")
        profits = {}
        for action, column in zip(economics.actions, self.columns.values()):
            conversion = economics.conversion(action.conversion_drop)
            risk = economics.remaining_risk(probability, action.return_reduction)
            profits[column] = economics.expected_profit(
                order_value, conversion, risk, action.fee_kept(risk)
            )
        return df.withColumns(profits)

    def detach(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.columns.values())

    def profit(self, action: Column | str) -> Column:
        """Return the expected profit of an action, given as a name or a column of names."""
        if isinstance(action, str):
            return col(self.columns[action])
        return first_match(
            (action == name, col(column)) for name, column in self.columns.items()
        )

    def best(
        self, candidates: Sequence[str], protected: Column | None = None
    ) -> Column:
        """Select the most profitable candidate, breaking ties by list order, or no friction if all profits are null.

        ``HARSH_ACTIONS`` are excluded for rows where ``protected`` is true.
        """
        profits = {name: self.profit(name) for name in candidates}
        if protected is not None:
            profits |= {
                name: when(~protected, profits[name])
                for name in HARSH_ACTIONS
                if name in profits
            }
        tie_threshold = greatest(lit(None), *profits.values()) - TIE_TOLERANCE
        return first_match(
            ((profit >= tie_threshold, name) for name, profit in profits.items()),
            NO_FRICTION,
        )


def compute_expected_profit_by_action(
    scored: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Return one row per order and action, with its expected profit and its conversion and return probabilities."""
    action_structs = (
        named_struct(
            intervention=action.name,
            conversion_prob=economics.conversion(action.conversion_drop),
            adj_rto_prob=economics.remaining_risk(
                col("rto_prob"), action.return_reduction
            ),
            fee=action.fee_kept(
                economics.remaining_risk(col("rto_prob"), action.return_reduction)
            ),
        )
        for action in economics.actions
    )
    profit = economics.expected_profit(
        *map(col, ("order_value_inr", "conversion_prob", "adj_rto_prob", "fee"))
    )
    result = scored.select(
        "order_id", "order_value_inr", explode_records(action_structs)
    ).withColumn("expected_profit", profit)
    return result.drop("order_value_inr", "fee")
