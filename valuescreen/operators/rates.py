"""Solve for the internal rate of return (IRR) of a series of payments at a given price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-13


def with_yearly_factor(
    df: DataFrame, output_col: str, payments: Column, price: Column
) -> DataFrame:
    """Add the unique positive ``x`` (1 + IRR) for which ``price = sum(amount / x ** years)``.

    ``payments`` is a non-empty array of ``(amount, years)`` structs; both fields and the price must
    be positive. The log of the sum is convex and decreasing in ``ln x``, so Newton's method
    converges without overshooting when started below the root. The initial guess is the largest
    ``x`` at which a single payment's present value equals the price, which also prevents overflow.
    """
    terms = F.transform(
        payments,
        lambda payment: F.struct(
            (F.ln(payment["amount"]) - F.ln(price)).alias("log_share"),
            payment["years"].alias("years"),
        ),
    )
    initial_guess = F.array_max(
        F.transform("_terms", lambda term: term["log_share"] / term["years"])
    )
    yearly_factor = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_NEWTON_STEPS)),
        _solver_state(initial_guess, F.lit(1.0)),
        lambda state, _: F.when(
            state["step"] > _TOLERANCE, _newton_step(state)
        ).otherwise(state),
        lambda state: F.exp(state["log_factor"]),
    )
    return (
        df.withColumn("_terms", terms)
        .withColumn(output_col, yearly_factor)
        .drop("_terms")
    )


def _solver_state(log_factor: Column, step: Column) -> Column:
    return F.struct(log_factor.alias("log_factor"), step.alias("step"))


def _newton_step(state: Column) -> Column:
    def make_accumulator(present_value: Column, time_weighted_value: Column) -> Column:
        return F.struct(
            present_value.alias("worth"), time_weighted_value.alias("timed_worth")
        )

    def add_term(acc: Column, term: Column) -> Column:
        present_value = F.exp(term["log_share"] - state["log_factor"] * term["years"])
        return make_accumulator(
            acc["worth"] + present_value,
            acc["timed_worth"] + present_value * term["years"],
        )

    def compute_next_state(acc: Column) -> Column:
        step = F.ln(acc["worth"]) * acc["worth"] / acc["timed_worth"]
        return _solver_state(state["log_factor"] + step, step)

    return F.aggregate(
        "_terms", make_accumulator(F.lit(0.0), F.lit(0.0)), add_term, compute_next_state
    )
