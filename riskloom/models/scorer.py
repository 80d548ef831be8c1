"""Bundle a feature pipeline with a model so training and scoring use the same preprocessing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from riskloom.functions.expressions import quote_identifier, vector


@dataclass
class FeaturePipeline:
    """Fitted ``steps``, each with a ``transform`` method, and the feature ``columns`` they produce.

    If there are ``sparse`` features, the steps also output the ``rare`` and ``levels`` columns.
    """

    steps: list
    columns: list[str]
    sparse: int = 0

    @property
    def inputs(self) -> list[str]:
        return ["features", "rare", "levels"] if self.sparse else ["features"]

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply each step to the DataFrame in order."""
        for step in self.steps:
            df = step.transform(df)
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the array columns named in ``inputs``, preserving the original columns."""
        prepared_df = self.apply(df.select("*", struct("*").alias("_source")))
        return prepared_df.select(
            "_source.*", vector(self.columns).alias("features"), *self.inputs[1:]
        )


@dataclass
class Scorer:
    """Scores rows with any fitted ``model`` whose ``column`` method reads the ``features`` array.

    Models with per-level statistics join them to the rows in ``with_levels``.
    """

    preparation: FeaturePipeline
    model: object

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        prepared_df = self.preparation.transform(df)
        if hasattr(self.model, "with_levels"):
            prepared_df = self.model.with_levels(prepared_df)
        passthrough_cols = [
            quote_identifier(name) for name in df.columns if name != output_col
        ]
        return prepared_df.select(
            *passthrough_cols, self.model.column().alias(output_col)
        )
