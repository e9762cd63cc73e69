"""Checkout interventions and the per-order profit model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from doorstep.functions.columns import clip

NO_FRICTION = "No_Friction"
FEE_20 = "Fee_20_COD"
FEE_50 = "Fee_50_COD"
PREPAID_INCENTIVE = "Prepaid_Incentive"
COD_RESTRICTION = "COD_Restriction"

# Actions that a risk score must never trigger for customers in the top quartile of lifetime value.
HARSH_ACTIONS = (FEE_50, COD_RESTRICTION)

# Reverse logistics cost per returned order, in INR.
FLAT_RETURN_COST = 100

# Probability bounds: conversion never drops to zero, and a return is never certain.
MIN_CONVERSION = 0.01
MAX_RETURN_PROBABILITY = 0.98


@dataclass(frozen=True)
class Action:
    """An intervention with its conversion drop and return reduction (both fractions) and its fee in INR.

    If ``is_deposit`` is set, the fee is refunded on delivery and retained only for returned orders.
    """

    name: str
    conversion_drop: float
    return_reduction: float
    fee: float
    is_deposit: bool = False

    def fee_kept(self, return_probability: Column) -> Column:
        """Return the expected fee retained per placed order, given its return probability."""
        return (
            return_probability * self.fee if self.is_deposit else lit(float(self.fee))
        )


# Assumed effects of the five interventions, in tie-breaking order.
ACTIONS = (
    Action(NO_FRICTION, 0.0, 0.0, 0),
    Action(FEE_20, 0.05, 0.15, 20),
    Action(FEE_50, 0.10, 0.30, 50),
    Action(PREPAID_INCENTIVE, -0.03, 0.55, 0),
    Action(COD_RESTRICTION, 0.35, 1.0, 0),
)


@dataclass(frozen=True)
class Economics:
    """Assumptions used in all profit calculations. Rates are fractions of the order value.

    By default an action cannot raise conversion (``max_conversion``) and a returned order keeps its margin
    (``margin_lost_on_return``).
    """

    margin_rate: float = 0.18
    logistics_rate: float = 0.06
    restock_rate: float = 0.04
    flat_return_cost: float = FLAT_RETURN_COST
    max_conversion: float = 1.0
    margin_lost_on_return: bool = False
    actions: tuple[Action, ...] = ACTIONS

    def conversion(self, drop: Column | float) -> Column:
        """Return the checkout conversion probability after applying ``drop``."""
        if isinstance(drop, Column):
            return clip(1 - drop, MIN_CONVERSION, self.max_conversion)
        return lit(float(min(max(1 - drop, MIN_CONVERSION), self.max_conversion)))

    def remaining_risk(self, probability: Column, reduction: Column | float) -> Column:
        """Compute the return probability after applying an action's ``reduction``."""
        return clip(probability * (1 - reduction), 0.0, MAX_RETURN_PROBABILITY)

    def placed_profit(self, order_value: Column, return_probability: Column) -> Column:
        """Return a placed order's profit before fees; ``return_probability`` is 1 or 0 once the outcome is known."""
        return_loss_rate = self.restock_rate + (
            self.margin_rate if self.margin_lost_on_return else 0
        )
        contribution = (
            order_value * self.margin_rate - order_value * self.logistics_rate
        )
        return contribution - return_probability * (
            order_value * return_loss_rate + self.flat_return_cost
        )

    def expected_profit(
        self,
        order_value: Column,
        conversion: Column,
        return_probability: Column,
        fee: Column | float,
    ) -> Column:
        """Return the expected profit per checkout.

        The estimate is deliberately conservative about friction: the fee is discounted by the conversion rate twice,
        and an abandoned checkout is penalised by its forgone margin.
        """
        profit_if_placed = (
            self.placed_profit(order_value, return_probability) + conversion * fee
        )
        return conversion * profit_if_placed - (1 - conversion) * (
            order_value * self.margin_rate
        )


DEFAULT_ECONOMICS = Economics()
