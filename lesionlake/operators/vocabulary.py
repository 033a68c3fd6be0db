"""The distinct training values of each categorical column, indexed in code point order.

Categories are entered manually and include free-text notes, so a vocabulary grows with the data and is kept as a
DataFrame. Low-cardinality columns with short values are encoded with an array literal. All others use a join,
which is broadcast only if that column's vocabulary was measured to be small enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lesionlake.execution import collect_summary, create_local_dataframe
from lesionlake.operators.cleaning import fill_missing_categories
from lesionlake.operators.joins import lookup_join
from lesionlake.operators.ordering import with_running_totals
from lesionlake.workspace import materialize

VOCABULARY_SCHEMA = "feature STRING, category STRING, n BIGINT, slot INT"

# Vocabularies up to this size are indexed with a window function; larger ones are range-partitioned first.
MAX_WINDOW_VALUES = 100_000

# Maximum cardinality and value length for encoding a column with an array literal.
_MAX_LISTED_VALUES, _MAX_LISTED_LENGTH = 64, 100


@dataclass(frozen=True)
class VocabularyStats:
    """A column's vocabulary size, the mean and standard deviation of its training codes, and its first values."""

    size: int = 0
    n_bytes: int = 0
    center: float = 0.0
    scale: float = 1.0
    listed: Sequence[str] = ()


@dataclass(frozen=True)
class Vocabulary:
    """Category lookup. `table` has one row per `feature` and `category`, with zero-based index `slot` and count `n`."""

    table: DataFrame
    stats: Mapping[str, VocabularyStats]
    missing_token: str

    @classmethod
    def fit(
        cls, train: DataFrame, columns: Sequence[str], missing_token: str
    ) -> Vocabulary:
        if not columns:
            return cls(
                create_local_dataframe(train.sparkSession, [], VOCABULARY_SCHEMA),
                {},
                missing_token,
            )
        unpivoted = fill_missing_categories(train, columns, missing_token).unpivot(
            [], list(columns), "feature", "category"
        )
        counts = materialize(
            unpivoted.groupBy("feature", "category").agg(F.expr("count(*) AS n"))
        )
        return cls.of_table(_assign_category_indices(counts), columns, missing_token)

    @classmethod
    def of_table(
        cls, table: DataFrame, columns: Sequence[str], missing_token: str
    ) -> Vocabulary:
        inline_filter = (
            f"slot < {_MAX_LISTED_VALUES} AND length(category) <= {_MAX_LISTED_LENGTH}"
        )
        summary = table.groupBy("feature").agg(
            F.expr("count(*) AS size"),
            F.expr("sum(octet_length(category) + 64) AS n_bytes"),
            F.expr("sum(double(slot) * n) / sum(n) AS center"),
            F.expr(
                "if(size = 1, 1, sqrt(sum(double(slot) * slot * n) / sum(n) - center * center)) AS scale"
            ),
            F.expr(
                f"sort_array(collect_list(struct(slot, category)) FILTER (WHERE {inline_filter})).category AS listed"
            ),
        )
        stats = {
            feature: VocabularyStats(*values)
            for feature, *values in collect_summary(summary)
        }
        return cls(
            table,
            {column: stats.get(column, VocabularyStats()) for column in columns},
            missing_token,
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each category with its index. Values unseen in training are encoded as the vocabulary size."""
        encoded = fill_missing_categories(df, list(self.stats), self.missing_token)
        code_exprs = {}
        for column, stats in self.stats.items():
            if len(stats.listed) == stats.size:
                # array_position returns 0 for unseen values, which pmod maps to the out-of-vocabulary index.
                position = F.array_position(
                    F.lit(list(stats.listed)).cast("array<string>"), F.col(column)
                )
                code_exprs[column] = F.pmod(position - 1, stats.size + 1).cast("int")
            else:
                lookup = self.table.filter(F.col("feature") == column).selectExpr(
                    "category", f"slot AS _{column}_slot"
                )
                encoded = lookup_join(
                    encoded, F.col(column), lookup, "category", stats.n_bytes
                )
                code_exprs[column] = F.expr(f"coalesce(_{column}_slot, {stats.size})")
        return encoded.withColumns(code_exprs).select(*df.columns)


def _assign_category_indices(counts: DataFrame) -> DataFrame:
    if counts.count() <= MAX_WINDOW_VALUES:
        return counts.withColumn(
            "slot",
            F.row_number().over(Window.partitionBy("feature").orderBy("category")) - 1,
        )
    partitioned = materialize(
        counts.repartitionByRange("feature", "category").withColumn(
            "range", F.spark_partition_id()
        )
    )
    ranked = with_running_totals(
        partitioned, ["feature"], ["category"], F.col("range"), {"rank": F.lit(1)}
    )
    return materialize(
        ranked.selectExpr("feature", "category", "n", "int(rank - 1) AS slot")
    )
