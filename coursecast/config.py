"""Thresholds and model settings, in one frozen place.

Every rule of the scoring and feature code reads its numbers from here, so a team
can re-tune the business rules without touching the column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DecisionRules:
    """Bounds and tiers applied to model forecasts of a proposed course."""

    # demand forecasts are clipped to this range after rounding
    demand_min: float = 100.0
    demand_max: float = 220.0
    # demand tiers: at least high -> High Demand, at least medium -> Medium Demand
    demand_high: float = 175.0
    demand_medium: float = 150.0
    # revenue tiers: at least high -> High Yield, at least medium -> Medium Yield
    revenue_high: float = 60000.0
    revenue_medium: float = 20000.0
    # pricing advice: above when price > above_ratio x benchmark,
    # below when paid and price < below_ratio x benchmark
    price_above_ratio: float = 1.3
    price_below_ratio: float = 0.7
    # benchmarks used for a category that has no courses
    default_avg_revenue: float = 35000.0
    default_avg_enrollment: float = 165.0
    default_avg_price: float = 200.0


@dataclass(frozen=True)
class HeuristicRules:
    """The model-free demand forecast: mean + rating_weight x (rating - pivot) + match_bonus."""

    rating_pivot: float = 3.0
    rating_weight: float = 1.5
    match_bonus: float = 2.0
    default_avg_enrollment: float = 165.0
    demand_min: float = 100.0
    demand_max: float = 220.0


@dataclass(frozen=True)
class FormLimits:
    """Inclusive limits of the proposal form; rows outside them are flagged."""

    price_low: float = 0.0
    price_high: float = 1000.0
    duration_low: float = 1.0
    duration_high: float = 100.0
    rating_low: float = 1.0
    rating_high: float = 5.0
    experience_low: int = 1
    experience_high: int = 30
    levels: tuple[str, ...] = ("Beginner", "Intermediate", "Advanced")


@dataclass(frozen=True)
class ModelSettings:
    """The five regressors compared for each target, and the split."""

    test_fraction: float = 0.2
    seed: int = 42
    ridge_alpha: float = 10.0
    lasso_alpha: float = 1.0
    forest_trees: int = 100
    forest_depth: int = 5
    boosting_rounds: int = 100
    boosting_rate: float = 0.05
    boosting_depth: int = 3
    # the pair kept for scoring, whatever the leaderboard says ...
    demand_model: str = "lasso"
    revenue_model: str = "boosting"
    # ... unless the best-ranked model of each target should be kept instead
    keep_best_ranked: bool = False
    models: tuple[str, ...] = ("linear", "ridge", "lasso", "forest", "boosting")
    # category means of both targets are predictors; "all" takes them over every
    # course (so test courses leak into them), "train" over training courses only
    benchmarks_from: str = "all"


@dataclass(frozen=True)
class Settings:
    """All rule and model settings together."""

    decisions: DecisionRules = field(default_factory=DecisionRules)
    heuristic: HeuristicRules = field(default_factory=HeuristicRules)
    form: FormLimits = field(default_factory=FormLimits)
    models: ModelSettings = field(default_factory=ModelSettings)


DEFAULTS = Settings()
