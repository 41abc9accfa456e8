"""Model configurations and experiment sizes for the studies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from wardlens.learning.bayes import NaiveBayes
from wardlens.learning.boosting import BoostedTrees
from wardlens.learning.decision import DecisionTree
from wardlens.learning.forest import Forest
from wardlens.learning.linear import KernelSvm, Logistic
from wardlens.learning.neighbours import NearestNeighbours
from wardlens.learning.samples import Learner
from wardlens.learning.trees import TreeParams
from wardlens.learning.tuning import Search, grid

DEFAULT_FOREST = Forest(trees=100)
PRESET_FOREST = Forest(
    trees=1000, rules=TreeParams(max_depth=20, max_features=11, min_split=5)
)

# A bootstrap sample omits a row with probability 1/e, so each row is out-of-bag for about 100 trees.
OUT_OF_BAG_FOREST = Forest(trees=272)

NUM_NEIGHBOURS = 5
CLASSIFIERS: Mapping[str, Learner] = {
    "tree": DecisionTree(),
    "neighbours": NearestNeighbours(NUM_NEIGHBOURS),
    "bayes": NaiveBayes(),
    "svm": KernelSvm(),
    "forest": DEFAULT_FOREST,
    "boosted": BoostedTrees(trees=100, max_depth=6, learning_rate=0.3),
}

GRID_DEPTHS = range(1, 20)
GRID_FEATURE_COUNTS = range(1, 12)


def build_grid_searches(
    param_grids: Mapping[str, Mapping[str, Sequence]],
) -> dict[str, Search]:
    """Build a grid search for each named classifier from its hyperparameter grid."""
    learners = {**CLASSIFIERS, "logistic": Logistic()}
    if unknown := param_grids.keys() - learners.keys():
        raise ValueError(
            f"Unknown classifiers {sorted(unknown)}; choose among {sorted(learners)}"
        )
    return {
        name: Search(learners[name], grid(**param_grid))
        for name, param_grid in param_grids.items()
    }


DEFAULT_SEARCHES = build_grid_searches(
    {
        "logistic": {"cost": [0.01, 0.1, 1.0, 10.0, 100.0]},
        "tree": {"max_depth": GRID_DEPTHS},
        "boosted": {"max_depth": [3, 6], "learning_rate": [0.1, 0.3]},
    }
)


@dataclass(frozen=True)
class StudySettings:
    """Training configuration for a study or experiment. Use smaller values for a quick trial run."""

    classifiers: Mapping[str, Learner] = field(default_factory=lambda: CLASSIFIERS)
    forest: Forest = DEFAULT_FOREST
    preset_forest: Forest = PRESET_FOREST
    out_of_bag_forest: Forest = OUT_OF_BAG_FOREST
    repeats: int = 50
    folds: int = 10
    grid_depths: Sequence[int] = GRID_DEPTHS
    grid_feature_counts: Sequence[int] = GRID_FEATURE_COUNTS

    def with_training_rows(self, training_rows: int | None) -> StudySettings:
        """Return a copy that caps training rows for all forests and boosters (``None`` for no limit)."""

        def apply_row_limit(learner: Learner) -> Learner:
            supports_limit = hasattr(learner, "training_rows")
            return (
                replace(learner, training_rows=training_rows)
                if supports_limit
                else learner
            )

        return replace(
            self,
            classifiers={
                name: apply_row_limit(learner)
                for name, learner in self.classifiers.items()
            },
            forest=apply_row_limit(self.forest),
            preset_forest=apply_row_limit(self.preset_forest),
            out_of_bag_forest=apply_row_limit(self.out_of_bag_forest),
        )


DEFAULT_SETTINGS = StudySettings()
