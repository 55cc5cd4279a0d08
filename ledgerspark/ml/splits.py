"""Seeded dataset splits with exact sizes.

Examples are ordered by a hash of the seed and their ``line_id``, so splits are deterministic
regardless of row order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from ledgerspark.operators.ordered import number_rows

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def stratified_folds(examples: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one, within each class and overall.

    Examples are sorted by class, randomly ordered within each class, and assigned to folds round-robin.
    """
    numbered, _ = number_rows(examples, ["class_num", *_random_sort_keys(seed)], "fold")
    return numbered.withColumn("fold", (col("fold") % folds).cast("int"))


def holdout_split(examples: DataFrame, seed: int = 1) -> DataFrame:
    """Add a ``split_name`` column: 60% train, 20% validation and 20% test, rounding the holdout size up."""
    numbered, row_count = number_rows(examples, _random_sort_keys(seed), "_number")
    holdout_size = (2 * row_count + 4) // 5
    index = col("_number")
    split_name = (
        when(index < (holdout_size + 1) // 2, TEST)
        .when(index < holdout_size, VALIDATION)
        .otherwise(TRAIN)
    )
    return numbered.withColumn("split_name", split_name).drop("_number")


def filter_by_split(examples: DataFrame, *split_names: str) -> DataFrame:
    """Filter the output of ``holdout_split`` to the given splits."""
    return examples.where(col("split_name").isin(*split_names))


def _random_sort_keys(seed: int) -> list[Column]:
    return [xxhash64(lit(seed), "line_id"), col("line_id")]
