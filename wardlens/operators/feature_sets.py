"""Named subsets of feature columns from a table with one row per sample."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from wardlens.functions.names import decode_name
from wardlens.operators.reshape import summarise_per_column, select_columns
from wardlens.runtime import create_lookup_table
from wardlens.schema import LABEL, VISIT


@dataclass(frozen=True)
class FeatureSets:
    """Named lists of feature columns that share one table, so rows are stored only once."""

    table: DataFrame
    sets: Mapping[str, Sequence[str]]
    key: str = VISIT
    label: str = LABEL

    def __getitem__(self, name: str) -> Sequence[str]:
        return self.sets[name]

    def names(self) -> list[str]:
        """Return the feature set names."""
        return list(self.sets)

    def only(self, *names: str) -> FeatureSets:
        """Return a copy containing only the named feature sets."""
        return replace(self, sets={name: self.sets[name] for name in names})

    def all_features(self) -> list[str]:
        """Return the columns used by any feature set, in table order."""
        feature_columns = set().union(*self.sets.values())
        return [name for name in self.table.columns if name in feature_columns]

    def frame(self, name: str) -> DataFrame:
        """Select the key, the named set's features and the label, in that order."""
        return select_columns(self.table, [self.key, *self.sets[name], self.label])

    def listing(self) -> DataFrame:
        """Return a lookup table mapping each ``feature_set`` and ``feature`` to its ``column_name``."""
        return create_lookup_table(
            self.table.sparkSession,
            [
                (name, column, decode_name(column))
                for name in self.sets
                for column in self[name]
            ],
            "feature_set string, column_name string, feature string",
        )

    def class_means(self) -> DataFrame:
        """Compute ``n_rows`` and per-class means for each ``feature_set`` and ``feature``."""
        label, value = col(self.label), col("value")
        means = [
            avg(when(label == k, value)).alias(f"mean_{self.label}_{k}") for k in (0, 1)
        ]
        column_stats = summarise_per_column(
            self.table,
            self.all_features(),
            lambda values, by: values.groupBy(*by).agg(
                count("*").alias("n_rows"), *means
            ),
            keep=[self.label],
        )
        feature_stats = self.listing().join(column_stats, "column_name", "left")
        return feature_stats.drop("column_name").fillna({"n_rows": 0})


def find_constant_columns(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the numeric columns with exactly one distinct value, by comparing min and max."""

    def filter_constant_groups(values: DataFrame, by: Sequence[str]) -> DataFrame:
        is_constant = (F.min("value") == F.max("value")).alias("is_constant")
        return values.groupBy(*by).agg(is_constant).where("is_constant")

    return {
        row.column_name
        for row in summarise_per_column(df, columns, filter_constant_groups).collect()
    }
