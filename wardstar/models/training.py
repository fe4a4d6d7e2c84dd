"""Training data preparation shared by the models."""

from pyspark.sql import DataFrame

from wardstar.sources.scratch import materialize


def materialize_training_set(train_df: DataFrame) -> DataFrame:
    """Materialize the training set so solver iterations do not recompute upstream joins.

    Raises:
        ValueError: If the training set is empty.
    """
    train_df = materialize(train_df)
    if train_df.isEmpty():
        raise ValueError("There is nothing to train on")
    return train_df
