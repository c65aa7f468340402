"""Training, validation and test splits, assigned by season to prevent temporal leakage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scrimmage.rules import MODELED_POSITIONS


@dataclass(frozen=True)
class SeasonSplit:
    """The seasons in each split. Raises ``ValueError`` if the splits overlap or are out of order."""

    train: Sequence[int] = (2019, 2020, 2021, 2022)
    val: int = 2023
    test: int = 2024

    def __post_init__(self) -> None:
        if not self.train or not max(self.train) < self.val < self.test:
            raise ValueError(
                f"training, validation and test seasons must follow one another, not {self}"
            )

    @property
    def seasons(self) -> list[int]:
        return [*self.train, self.val, self.test]

    def assign(self, games: DataFrame) -> DataFrame:
        """Filter games to the configured seasons and set ``split`` to 'train', 'val' or 'test'."""
        season = col("season")
        split = (
            when(season == self.test, "test")
            .when(season == self.val, "val")
            .otherwise("train")
        )
        return games.filter(season.isin(self.seasons)).withColumn("split", split)


DEFAULT_SPLIT = SeasonSplit()


def modeled(df: DataFrame) -> DataFrame:
    return df.filter(col("position").isin(*MODELED_POSITIONS))


def build_labeled_examples(
    features: DataFrame, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Return the games at modeled positions that have a non-null label, with their ``split`` assigned.

    Compute features before calling this: the games filtered out here still count toward a player's history.
    """
    return split.assign(modeled(features)).filter("fantasy_points IS NOT NULL")
