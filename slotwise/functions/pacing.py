"""Pacing controllers that scale a campaign's bids to spread its budget over the full horizon.

Each controller defines a state transition that works on both Spark columns and NumPy arrays.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import transform

from slotwise.functions.calendar import HOURS_PER_DAY
from slotwise.functions.elementwise import Values, clip, maximum
from slotwise.functions.nested import to_struct, scan

MIN_MULTIPLIER = 0.1
MAX_MULTIPLIER = 3.0

Fields = Mapping[str, Values] | Column


@dataclass(frozen=True)
class SmoothedPacer:
    """Adjusts the multiplier toward the on-budget spend rate, with smoothing factor ``alpha``."""

    steps: int = HOURS_PER_DAY
    alpha: float = 0.3

    initial: ClassVar[dict[str, float]] = {"multiplier": 1.0, "spent": 0.0}

    def advance(
        self, state: Fields, step: Values, spend: Values, budget: Values
    ) -> dict[str, Values]:
        """Return the next state, given the zero-based ``step`` and its ``spend``."""
        spent = state["spent"] + spend
        time_remaining = maximum(1.0 - (step + 1) / self.steps, 1e-6)
        required_rate_ratio = maximum(budget - spent, 0.0) / time_remaining / budget
        multiplier = state["multiplier"] * (
            1.0 - self.alpha + self.alpha * required_rate_ratio
        )
        return {
            "multiplier": clip(multiplier, MIN_MULTIPLIER, MAX_MULTIPLIER),
            "spent": spent,
        }


@dataclass(frozen=True)
class PidPacer:
    """PID controller that targets an equal share of the budget in each step."""

    steps: int = HOURS_PER_DAY
    proportional: float = 0.5
    integral: float = 0.1
    derivative: float = 0.05

    initial: ClassVar[dict[str, float]] = {
        "multiplier": 1.0,
        "spent": 0.0,
        "error_sum": 0.0,
        "last_error": 0.0,
    }

    def advance(
        self, state: Fields, step: Values, spend: Values, budget: Values
    ) -> dict[str, Values]:
        """Return the next state, given this step's ``spend``. Every step has the same target."""
        target = budget / self.steps
        error = target - spend
        error_sum = state["error_sum"] + error
        correction = (
            self.proportional * error
            + self.integral * error_sum
            + self.derivative * (error - state["last_error"])
        )
        multiplier = state["multiplier"] + correction / maximum(target, 1e-9)
        return {
            "multiplier": clip(multiplier, MIN_MULTIPLIER, MAX_MULTIPLIER),
            "spent": state["spent"] + spend,
            "error_sum": error_sum,
            "last_error": error,
        }


Pacer = SmoothedPacer | PidPacer


def pacer_states(pacer: Pacer, step_spends: Column, budget: Column) -> Column:
    """Return the controller state after each step, given an array of per-step spend."""
    return scan(
        transform(
            step_spends, lambda spend, step: to_struct({"step": step, "spend": spend})
        ),
        to_struct(pacer.initial),
        lambda state, item: to_struct(
            pacer.advance(state, item["step"], item["spend"], budget)
        ),
    )
