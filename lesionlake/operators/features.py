"""Metadata feature vectors: fitted on the training split, applied to any rows, and saved with a model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.columns import (
    CATEGORICAL_COLUMNS,
    CLASS_NAMES,
    TRAIN_FILTER,
    NUMERIC_COLUMNS,
    ORDINAL_COLUMNS,
)
from lesionlake.execution import (
    collect_summary,
    run_concurrently,
    create_local_dataframe,
)
from lesionlake.operators.cleaning import MISSING_TOKEN, get_existing_columns
from lesionlake.operators.imputation import (
    ScalingParams,
    impute_per_split,
    impute_from_split,
    fit_scaling_params,
)
from lesionlake.operators.vocabulary import VOCABULARY_SCHEMA, Vocabulary

ONE_HOT, ORDINAL = "one_hot", "ordinal"
ORDINAL_MISSING_TOKEN = "nan"

# Maps each encoding to its categorical columns and missing-value token.
_CATEGORY_CONFIG_BY_ENCODING = {
    ONE_HOT: (CATEGORICAL_COLUMNS, MISSING_TOKEN),
    ORDINAL: (ORDINAL_COLUMNS, ORDINAL_MISSING_TOKEN),
}

_LAYOUT_SCHEMA = """
    encoding STRING, numerics ARRAY<STRING>, categories ARRAY<STRING>, missing_token STRING, classes ARRAY<STRING>,
    scalings ARRAY<STRUCT<feature: STRING, fill_value: DOUBLE, center: DOUBLE, scale: DOUBLE>>
"""


@dataclass(frozen=True)
class FeatureState:
    """Encoding parameters fitted on the training split. `scalings` omits numeric columns with no training values.

    A one-hot vector holds the standardised numeric columns in `scalings`, then an unscaled block per categorical
    column. An ordinal vector holds the category codes, then all numeric columns, each standardised; missing
    values become 0.
    """

    encoding: str
    numerics: tuple[str, ...]
    scalings: Mapping[str, ScalingParams]
    vocabulary: Vocabulary

    def with_features(self, df: DataFrame) -> DataFrame:
        """Replace the metadata columns with the dense vector `features`."""
        one_hot_blocks = [
            _one_hot_block(column, size) for column, size in self._block_sizes().items()
        ]
        return self._encode(
            df, "features", F.concat(self._scaled_values(), *one_hot_blocks)
        )

    def with_model_inputs(self, df: DataFrame) -> DataFrame:
        """Replace the metadata columns with a `metadata` struct of scaled `values` and one-hot indices (`ones`)."""
        block_sizes = self._block_sizes()
        index_exprs = [
            f"if({column} < {size}, {offset} + {column}, NULL)"
            for (column, size), offset in zip(block_sizes.items(), self._input_starts())
        ]
        one_hot_indices = F.expr(
            f"array_compact(CAST(array({', '.join(index_exprs)}) AS ARRAY<INT>)) AS ones"
        )
        return self._encode(
            df,
            "metadata",
            F.struct(self._scaled_values().alias("values"), one_hot_indices),
        )

    @property
    def n_inputs(self) -> int:
        """The dimension of the input vector represented by `with_model_inputs`."""
        return self._input_starts()[-1]

    def named_inputs(self) -> DataFrame:
        """Return the `feature` at each input `position`, plus the `category` and row count `n` for one-hot slots."""
        vocabulary_df = self.vocabulary.table
        spark = vocabulary_df.sparkSession
        schema = "position INT, feature STRING"
        offsets_df = create_local_dataframe(
            spark, zip(self._input_starts(), self._block_sizes()), schema
        )  # One row per column.
        one_hot_df = vocabulary_df.join(F.broadcast(offsets_df), "feature").withColumn(
            "position", F.expr("position + slot")
        )
        scaled_df = create_local_dataframe(
            spark, enumerate(self._scaled_columns()), schema
        )
        return scaled_df.unionByName(one_hot_df.drop("slot"), allowMissingColumns=True)

    def describe(self) -> DataFrame:
        """Return one row per scaled numeric column and one per category value."""
        schema = "feature STRING, slot INT, category STRING, fill_value DOUBLE, center DOUBLE, scale DOUBLE"
        vocabulary_df = self.vocabulary.table.drop("n")
        numeric_rows = [
            (name, 0, None, *astuple(scaling))
            for name, scaling in self.scalings.items()
        ]
        return create_local_dataframe(
            vocabulary_df.sparkSession, numeric_rows, schema
        ).unionByName(vocabulary_df, allowMissingColumns=True)

    def save(self, path: str) -> None:
        vocabulary = self.vocabulary
        spark = vocabulary.table.sparkSession
        scalings = [
            (name, *astuple(scaling)) for name, scaling in self.scalings.items()
        ]
        layout = (
            self.encoding,
            self.numerics,
            list(vocabulary.stats),
            vocabulary.missing_token,
            CLASS_NAMES,
            scalings,
        )
        run_concurrently(
            spark,
            lambda: create_local_dataframe(
                spark, [layout], _LAYOUT_SCHEMA
            ).write.parquet(f"{path}/layout", mode="overwrite"),
            lambda: vocabulary.table.write.parquet(
                f"{path}/vocabulary", mode="overwrite"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        (layout,) = collect_summary(
            spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{path}/layout")
        )
        vocabulary_df = spark.read.schema(VOCABULARY_SCHEMA).parquet(
            f"{path}/vocabulary"
        )
        scalings = {
            feature: ScalingParams(*params) for feature, *params in layout.scalings
        }
        vocabulary = Vocabulary.of_table(
            vocabulary_df, layout.categories, layout.missing_token
        )
        return cls(layout.encoding, tuple(layout.numerics), scalings, vocabulary)

    def _encode(self, df: DataFrame, output_col: str, vector: Column) -> DataFrame:
        if self.encoding == ONE_HOT:
            df = impute_from_split(df, self.scalings, list(self.scalings))
        return (
            self.vocabulary.encode(df)
            .withColumn(output_col, vector)
            .drop(*self.numerics, *self.vocabulary.stats)
        )

    def _scaled_columns(self) -> list[str]:
        if self.encoding == ONE_HOT:
            return [column for column in self.numerics if column in self.scalings]
        return [*self.vocabulary.stats, *self.numerics]

    def _scaled_values(self) -> Column:
        fitted_stats = {**self.vocabulary.stats, **self.scalings}
        scaled_exprs = [
            (
                f"coalesce(({column} - double('{fitted_stats[column].center}')) / double('{fitted_stats[column].scale}'), 0)"
                if column in fitted_stats
                else "0"
            )
            for column in self._scaled_columns()
        ]
        return F.expr(f"CAST(array({', '.join(scaled_exprs)}) AS ARRAY<FLOAT>)")

    def _block_sizes(self) -> dict[str, int]:
        one_hot_stats = self.vocabulary.stats if self.encoding == ONE_HOT else {}
        return {column: stats.size for column, stats in one_hot_stats.items()}

    def _input_starts(self) -> list[int]:
        return list(
            accumulate(
                self._block_sizes().values(), initial=len(self._scaled_columns())
            )
        )


def _one_hot_block(code_col: str, size: int) -> Column:
    """One-hot encode `code_col` as an array of length `size`. Unseen values (code `size`) yield all zeros."""
    leading_zeros = f"array_repeat(0F, {code_col})"
    trailing_zeros = f"array_repeat(0F, {size - 1} - {code_col})"
    return F.expr(
        f"concat({leading_zeros}, array_repeat(1F, int({code_col} < {size})), {trailing_zeros})"
    )


def fit_features(
    df: DataFrame, encoding: str, categorical_cols: Sequence[str] = ()
) -> tuple[FeatureState, DataFrame]:
    """Fit an encoding on the training split and return the state and the DataFrame to apply it to.

    The one-hot state imputes missing values itself, using training medians. Ordinal models expect each split to be
    imputed with its own medians, which are not stored in the state, so the DataFrame is returned already imputed.
    `categorical_cols` overrides the encoding's default categorical columns.
    """
    default_cols, missing_token = _CATEGORY_CONFIG_BY_ENCODING[encoding]
    numeric_cols = tuple(get_existing_columns(df, NUMERIC_COLUMNS))
    train_df = df.filter(TRAIN_FILTER)
    scalings_by_split, vocabulary = run_concurrently(
        df.sparkSession,
        lambda: fit_scaling_params(
            train_df if encoding == ONE_HOT else df, numeric_cols
        ),
        lambda: Vocabulary.fit(
            train_df,
            get_existing_columns(df, categorical_cols or default_cols),
            missing_token,
        ),
    )
    state = FeatureState(
        encoding, numeric_cols, scalings_by_split.get("train", {}), vocabulary
    )
    return state, (
        df
        if encoding == ONE_HOT
        else impute_per_split(df, scalings_by_split, numeric_cols)
    )


def build_model_examples(
    df: DataFrame, encoding: str
) -> tuple[FeatureState, DataFrame]:
    """Like `fit_features`, but also apply the state to produce the `metadata` column that classifiers expect."""
    state, prepared_df = fit_features(df, encoding)
    return state, state.with_model_inputs(prepared_df)
