"""Predictor settings. The defaults are the production values."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

FlagMode = Literal["value", "presence"]

STAR_SCALE = (1.0, 5.0)
NEUTRAL_STARS = 3.0

# Rating model inputs, in feature vector order.
MODEL_FEATURES = (
    "average_stars",
    "user_review_count",
    "useful",
    "fans",
    "business_stars",
    "business_review_count",
    "compliment_note",
    "compliment_hot",
    "price_range",
    "card_accepted",
    "takeout",
    "reservations",
    "delivery",
    "breakfast",
    "lunch",
    "dinner",
    "outdoor_seating",
    "has_tv",
)

# The model features that are copied from the profiles rather than derived from attributes.
PROFILE_FEATURES = MODEL_FEATURES[:8]


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class NeighbourSettings:
    """Settings for item-based collaborative filtering, which predicts from a user's ratings of similar businesses.

    Attributes:
        k: Maximum number of neighbours per prediction.
        min_coraters: Minimum number of co-raters required to use a correlation.
        default_similarity: Fallback used when no correlation is available.
        similarity: Similarity metric. "constant" skips the computation and uses the default for every pair.
    """

    k: int = 100
    min_coraters: int = 10
    default_similarity: float = 0.5
    similarity: Literal["pearson", "constant"] = "pearson"

    def __post_init__(self) -> None:
        _require(self.k >= 1, "k must be at least 1")
        _require(self.min_coraters >= 2, "min_coraters must be at least 2")
        _require(
            0 < self.default_similarity <= 1, "default_similarity must lie in (0, 1]"
        )
        _require(
            self.similarity in ("pearson", "constant"),
            "similarity must be pearson or constant",
        )


@dataclass(frozen=True)
class TreeSettings:
    """Training settings for the gradient-boosted tree rating model.

    Attributes:
        learning_rate: Fraction of the residual that each new tree corrects.
        max_bins: Maximum number of bins per feature; trees split only at bin boundaries.
        flags: Whether a service flag is set when the attribute is true ("value") or whenever
            the attribute is present ("presence").
        min_leaf_share: Minimum fraction of training rows per leaf. Leaf values are not regularized,
            so fine bins would otherwise let the trees overfit a few noisy rows.
        absent_profile_weight: If positive, each training row is augmented with three copies at this sample weight,
            with the user profile, the business profile or both masked. This trains the model to score unknown ids.
    """

    trees: int = 500
    learning_rate: float = 0.115
    depth: int = 5
    seed: int = 1
    features: tuple[str, ...] = MODEL_FEATURES
    flags: FlagMode = "value"
    max_bins: int = 256
    min_leaf_share: float = 0.001
    absent_profile_weight: float = 0.0

    def __post_init__(self) -> None:
        _require(self.trees >= 1, "trees must be at least 1")
        _require(0 < self.learning_rate <= 1, "learning_rate must lie in (0, 1]")
        _require(self.depth >= 1, "depth must be at least 1")
        _require(2 <= self.max_bins <= 32_768, "max_bins must lie between 2 and 32,768")
        _require(0 <= self.min_leaf_share < 0.5, "min_leaf_share must lie in [0, 0.5)")
        _require(
            0 <= self.absent_profile_weight <= 1,
            "absent_profile_weight must lie in [0, 1]",
        )
        _require(len(self.features) >= 1, "features must not be empty")
        _require(self.flags in ("value", "presence"), "flags must be value or presence")


@dataclass(frozen=True)
class HybridSettings:
    """Settings for both predictors and for blending their scores.

    Attributes:
        cf_weight: Weight of the neighbourhood score in the blend; the model score gets `1 - cf_weight`.
        clip: Bounds for the blended prediction, or None to disable clipping.
    """

    neighbours: NeighbourSettings = NeighbourSettings()
    model: TreeSettings = TreeSettings()
    cf_weight: float = 0.001
    clip: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        _require(0 <= self.cf_weight <= 1, "cf_weight must lie in [0, 1]")
        _require(
            self.clip is None or self.clip[0] <= self.clip[1],
            "clip must be (low, high)",
        )


# A small ensemble with a higher learning rate, for experiments and jobs that retrain often.
COMPACT_TREES = TreeSettings(trees=20, learning_rate=0.4)
COMPACT_HYBRID = HybridSettings(model=COMPACT_TREES)

# The production model, also trained to score users and businesses that have no profile.
COLD_START_TREES = TreeSettings(absent_profile_weight=0.125)

# For consumers whose stored scores were computed with equal weights and key-presence flags.
LEGACY_HYBRID = HybridSettings(
    neighbours=NeighbourSettings(similarity="constant"),
    model=TreeSettings(flags="presence"),
)
