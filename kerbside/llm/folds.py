"""Deterministic train/holdout splits for fitting and evaluating the classifiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Folds(NamedTuple):
    """Assigns documents to ``count`` folds by the CRC-32 of their id. Fold ``held_out`` is excluded from training."""

    label: str
    count: int
    held_out: int

    def is_held_out(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.count).eqNullSafe(
            self.held_out
        )

    def training_labels(self, labels_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the training folds."""
        return labels_df.filter(~self.is_held_out()).select(
            "doc_id", F.col(self.label).alias("label")
        )

    def report(self, scores_df: DataFrame, threshold: float) -> DataFrame:
        """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
        predicted = (F.col("score") >= threshold).cast("int")
        return scores_df.select(
            "doc_id",
            self.is_held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


QUALITY_FOLDS = Folds("quality", count=3, held_out=1)
TOXICITY_FOLDS = Folds("toxic", count=4, held_out=2)
