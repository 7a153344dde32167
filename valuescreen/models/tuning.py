"""Jointly tune the screen's limits with an evolutionary search and walk-forward validation.

Each parameter set defines an equal-weighted portfolio of the eligible companies that reach its
``min_points`` and trade at or below its entry price. One pass over the data evaluates a whole
generation at all cutoffs and returns three metrics per parameter set and cutoff. The best
parameter sets for each cutoff are then mutated to produce the next generation.

Offspring generated for a cutoff depend on the returns before it, so they can only be selected from
that cutoff onwards. This prevents look-ahead bias: no selection depends on its validation period.
"""

import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.analytics.reports import HIGH_SCORE_THRESHOLD
from valuescreen.config import Limits
from valuescreen.operators.settings import (
    ParamSets,
    explode_param_sets,
    get_param_columns,
)
from valuescreen.screen.rules import (
    build_year_independent_tests,
    has_long_dividend_record,
    count_passed_tests,
    preconditions,
)
from valuescreen.screen.valuation import with_intrinsic_value, with_price_verdict
from valuescreen.session import create_local_dataframe
from valuescreen.workspace import materialize

# Search bounds for each limit, and for the minimum score required to buy a company.
SEARCH_SPACE = {
    "base_multiple": (5, 14),
    "growth_slope": (0.5, 3),
    "growth_hurdle_pct": (0, 60),
    "entry_multiple": (10, 35),
    "eligible_pe": (12, 40),
    "eligible_pb": (1.5, 8),
    "eligible_growth_5y_pct": (-20, 50),
    "eligible_debt_equity": (0.5, 3),
    "eligible_market_cap_bn": (0, 15),
    "eligible_yield_pct": (-2, 2),
    "min_pretax_income_m": (0, 200),
    "min_revenue_m": (0, 2000),
    "min_current_ratio": (1, 3),
    "min_dividend_years": (0, 30),
    "min_growth_pct": (0, 120),
    "max_pe": (8, 25),
    "max_price_to_assets": (10, 40),
    "min_margin_of_safety": (0.5, 2),
    "min_points": (3, 9),
}

# Shrinkage halves a trial's edge at this many picks, so a few lucky picks cannot win the search.
_SHRINKAGE_PICKS = 30
_PARENTS, _CHILDREN_PER_PARENT = 2, 3
# Per-parameter mutation probability, and the step's standard deviation as a fraction of the range.
_MUTATION_CHANCE, _MUTATION_STEP = 0.3, 0.25
_INTEGER_PARAMS = ("min_dividend_years", "min_points")

_REPORT_SCHEMA = f"""as_of date, settings_tried int, training_edge double, holdings bigint,
    tuned_factor double, baseline_factor double, market_factor double,
    {", ".join(f"{name} double" for name in SEARCH_SPACE)}"""


class _Portfolio(NamedTuple):
    holdings: int = 0
    factor: float = 1.0
    merit: float = 0.0


@dataclass
class _Trial:
    """A parameter set, the first cutoff at which it can be selected, and its results per cutoff."""

    setting: dict[str, float]
    usable_from: date = date.min
    portfolios: dict[date, _Portfolio] = field(default_factory=dict)

    def at(self, cutoff: date) -> _Portfolio:
        return self.portfolios.get(cutoff, _Portfolio())

    def edge_before(self, cutoff: date, market_merits: Mapping[date, float]) -> float:
        """Return earlier picks' mean excess merit over the market, shrunk towards zero."""
        history = [
            (self.at(day), merit)
            for day, merit in market_merits.items()
            if day < cutoff
        ]
        excess = sum(
            portfolio.holdings * (portfolio.merit - merit)
            for portfolio, merit in history
        )
        return excess / (
            sum(portfolio.holdings for portfolio, _ in history) + _SHRINKAGE_PICKS
        )


def log_growth(factor: Column) -> Column:
    """Return the log return, the default objective. Its mean is robust to a price unit error."""
    return F.log(factor)


def tune_walk_forward(
    outcomes: DataFrame,
    objective: Callable[[Column], Column] = log_growth,
    population: int = 96,
    generations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return the best parameters and their out-of-sample results for each cutoff after the first.

    ``outcomes`` are scored rows whose ``growth_factor`` covers the period up to the next cutoff.
    Parameters are selected on earlier cutoffs only. Their ``tuned_factor`` is reported alongside
    the baseline (current limits) and market factors; all three are arithmetic means of the raw
    factors. ``objective`` maps a factor to its ``merit``, which is used only for the search and the
    reported ``training_edge``.
    """
    # Every row is evaluated under every parameter set, so even a small table needs many partitions.
    num_partitions = int(outcomes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examples = outcomes.withColumn(
        "merit", F.zeroifnull(objective(F.col("growth_factor")))
    )
    examples = materialize(examples.repartition(num_partitions), "tuning-cases")
    means = sorted(examples.groupBy("as_of").avg("growth_factor", "merit").collect())
    market_factors = {cutoff: factor for cutoff, factor, _ in means}
    market_merits = {cutoff: mean_merit for cutoff, _, mean_merit in means}
    validation_cutoffs = list(market_merits)[1:]

    trials: list[_Trial] = []
    candidates = _init_population(population, random.Random(seed))
    for generation in range(generations if validation_cutoffs else 0):
        results = portfolios(examples, [trial.setting for trial in candidates])
        for setting_no, cutoff, *metrics in results.collect():
            candidates[setting_no].portfolios[cutoff] = _Portfolio(*metrics)
        trials += candidates
        candidates = list(
            _generate_offspring(trials, market_merits, f"{seed}/{generation}")
        )

    report = []
    for cutoff in validation_cutoffs:
        best, *others = _rank_trials(trials, cutoff, market_merits)
        training_stats = (len(others) + 1, best.edge_before(cutoff, market_merits))
        tuned_stats = (best.at(cutoff).holdings, best.at(cutoff).factor)
        benchmarks = (trials[0].at(cutoff).factor, market_factors[cutoff])
        best_params = (float(best.setting[name]) for name in SEARCH_SPACE)
        report.append(
            (cutoff, *training_stats, *tuned_stats, *benchmarks, *best_params)
        )
    return create_local_dataframe(outcomes.sparkSession, _REPORT_SCHEMA, report)


def portfolios(outcomes: DataFrame, param_sets: ParamSets) -> DataFrame:
    """Return ``holdings`` and mean ``factor`` and ``merit`` per parameter set and cutoff.

    Empty portfolios produce no row.
    """
    param_columns = get_param_columns(param_sets)
    min_points = param_columns.pop("min_points")
    limits = Limits(**param_columns)
    tests = build_year_independent_tests(limits) | {
        "test4": has_long_dividend_record(F.col("screen_year"), limits)
    }
    # The test for losses depends on no limit, so reuse its stored result for every parameter set.
    del tests["test3"]
    return (
        explode_param_sets(outcomes, param_sets)
        .where(preconditions(limits))
        .transform(with_intrinsic_value, limits)
        .transform(with_price_verdict, limits)
        .withColumns(tests)
        .where(
            F.expr("price > 0 AND price <= max_entry_price")
            & (count_passed_tests() >= min_points)
        )
        .groupBy("setting_no", "as_of")
        .agg(
            F.count("*").alias("holdings"),
            F.avg("growth_factor").alias("factor"),
            F.avg("merit").alias("merit"),
        )
    )


def get_baseline_params() -> dict[str, float]:
    """Return the screen's default limits as a point in the search space."""
    return asdict(Limits()) | {"min_points": HIGH_SCORE_THRESHOLD}


def _init_population(population: int, rng: random.Random) -> list[_Trial]:
    """Return the baseline trial, followed by alternating baseline mutations and random samples."""
    param_sets = [get_baseline_params()]
    while len(param_sets) < population:
        random_params = {
            name: rng.uniform(*bounds) for name, bounds in SEARCH_SPACE.items()
        }
        param_sets += [
            _mutate_params(param_sets[0], rng),
            _clip_and_round_params(random_params),
        ]
    return [_Trial(params) for params in param_sets[:population]]


def _generate_offspring(
    trials: Sequence[_Trial], market_merits: Mapping[date, float], seed: str
) -> Iterator[_Trial]:
    for cutoff in list(market_merits)[1:]:
        rng = random.Random(f"{seed}/{cutoff}")
        for parent in (
            _rank_trials(trials, cutoff, market_merits)[:_PARENTS]
            * _CHILDREN_PER_PARENT
        ):
            yield _Trial(_mutate_params(parent.setting, rng), usable_from=cutoff)


def _rank_trials(
    trials: Sequence[_Trial], cutoff: date, market_merits: Mapping[date, float]
) -> list[_Trial]:
    """Return the trials eligible at ``cutoff``, best first, with ties going to the older trial."""
    eligible = (trial for trial in trials if trial.usable_from <= cutoff)
    return sorted(
        eligible, key=lambda trial: -round(trial.edge_before(cutoff, market_merits), 10)
    )


def _mutate_params(params: Mapping[str, float], rng: random.Random) -> dict[str, float]:
    mutations = {
        name: rng.gauss(params[name], _MUTATION_STEP * (high - low))
        for name, (low, high) in SEARCH_SPACE.items()
        if rng.random() < _MUTATION_CHANCE
    }
    return _clip_and_round_params({**params, **mutations})


def _clip_and_round_params(params: Mapping[str, float]) -> dict[str, float]:
    return {
        name: round(
            min(max(params[name], low), high), 0 if name in _INTEGER_PARAMS else 2
        )
        for name, (low, high) in SEARCH_SPACE.items()
    }
