"""Matching rows to image files. `files_df` is any table with a unique `file_path`; only that column is read."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.paths import (
    base_name,
    file_name,
    has_image_extension,
    join_path,
    stem,
)
from lesionlake.functions.text import strip
from lesionlake.operators.cleaning import validate_labels
from lesionlake.operators.joins import lookup_join
from lesionlake.operators.ordering import top_n_per_group

# Folders to search for images after the root, in priority order.
SEARCH_FOLDERS = ("images", "image", "img", "imgs", "release", "data")

# Rules that normalise recorded paths and file paths to a join key, from strictest to loosest.
MATCH_RULES: dict[str, Callable[[Column], Column]] = {
    "exact": lambda path: path,
    "root": base_name,
    "name": lambda path: F.lower(base_name(path)),
    "stem": lambda path: F.lower(stem(base_name(path))),
}

# A stem-only match may be a different image, so it is never used for training or scoring.
HIGH_CONFIDENCE_RULES = ("exact", "root", "name")


def filter_image_files(files_df: DataFrame) -> DataFrame:
    """Keep files with an image extension and add their lowercase `name`."""
    return files_df.filter(has_image_extension("file_path")).withColumn(
        "name", F.lower(file_name("file_path"))
    )


def build_name_index(files_df: DataFrame) -> DataFrame:
    """Return one row per lowercase image name, with its stem, lexicographically first path and file count."""
    names_df = (
        filter_image_files(files_df)
        .groupBy("name")
        .agg(F.expr("min(file_path) AS path"), F.expr("count(*) AS n_files"))
    )
    return names_df.select(
        "name", stem("name").alias("stem"), F.expr("path AS file_path"), "n_files"
    )


def with_exists_flag(
    df: DataFrame, files_df: DataFrame, path_col: str = "image_path"
) -> DataFrame:
    """Add `exists`, which is true if the path exactly matches a file path."""
    joined_df = lookup_join(
        df,
        F.col(path_col),
        files_df.selectExpr("file_path", "true AS exists"),
        "file_path",
    )
    return joined_df.fillna(False, ["exists"])


def filter_existing_paths(
    df: DataFrame, files_df: DataFrame, path_col: str = "image_path"
) -> DataFrame:
    """Keep rows whose path exactly matches a file path."""
    return df.join(
        files_df.selectExpr(f"file_path AS {path_col}"), path_col, "left_semi"
    ).select(*df.columns)


def build_search_index(
    files_df: DataFrame, folders: Sequence[str] = SEARCH_FOLDERS
) -> DataFrame:
    """Index files by their path relative to the root or to a search folder.

    `place` is the first location containing the path: 0 for the root, otherwise its 1-based position in `folders`.
    """
    top_folder = F.substring_index("file_path", "/", 1)
    subpath = F.substr("file_path", F.length(top_folder) + 2)
    locations_df = files_df.select(
        "file_path",
        F.array_position(F.lit(list(folders)), top_folder).cast("int").alias("place"),
    )
    return (
        locations_df.filter("NOT endswith(file_path, '/')")
        .withColumn("place", F.expr("explode(array_distinct(array(0, place)))"))
        .groupBy(
            F.when(F.expr("place = 0"), F.col("file_path"))
            .otherwise(subpath)
            .alias("relative_path")
        )
        .agg(F.min("place").alias("place"))
    )


def _candidate_keys() -> dict[str, Column]:
    folder, name = strip("folder"), strip("file_name")
    return {
        "_nested": F.when((folder != "") & (name != ""), join_path(folder, name)),
        "_bare": F.when(name != "", join_path(name)),
    }


def prune_search_index(records_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Filter the output of `build_search_index` to the records' candidate paths.

    A shuffle hash join streams the index instead of sorting it.
    """
    candidates_df = records_df.select(
        F.explode(F.array(*_candidate_keys().values())).alias("relative_path")
    ).distinct()
    return index_df.join(
        candidates_df.hint("shuffle_hash"), "relative_path", "left_semi"
    )


def resolve_image_paths(
    records_df: DataFrame, index_df: DataFrame, folders: Sequence[str] = SEARCH_FOLDERS
) -> DataFrame:
    """Add `image_path` and `candidate_no` for the first candidate path that exists, or nulls if none does.

    The candidates are `folder/file_name` and then `file_name`, under the root and under each search folder in
    turn. `build_search_index` precomputes the first location of each, so a record needs two lookups, not fourteen.
    """
    keys = _candidate_keys()
    joined_df = records_df.withColumns(keys)
    for key in keys:
        joined_df = lookup_join(
            joined_df,
            F.col(key),
            index_df.withColumnRenamed("place", f"{key}_place"),
            "relative_path",
        )
    prefix = F.get(F.lit(["", *folders]), F.expr("least(_nested_place, _bare_place)"))
    path = join_path(
        prefix, F.expr("if(candidate_no = 2 * _nested_place + 1, _nested, _bare)")
    )
    return (
        joined_df.withColumn(
            "candidate_no", F.expr("least(2 * _nested_place + 1, 2 * _bare_place + 2)")
        )
        .withColumn("image_path", F.when(F.isnotnull("candidate_no"), path))
        .select(*records_df.columns, "image_path", "candidate_no")
    )


def validate_records(records_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Add `label`, `status` and, for accepted records, `image_path`.

    The status is 'accepted' or the first rejection reason: 'no_record', 'no_label', 'bad_label' or 'no_photo'.
    """
    status_sql = "CASE WHEN status != 'kept' THEN status WHEN image_path IS NULL THEN 'no_photo' ELSE 'accepted' END"
    return (
        resolve_image_paths(validate_labels(records_df), index_df)
        .withColumn("status", F.expr(status_sql))
        .withColumn("image_path", F.expr("if(status = 'accepted', image_path, NULL)"))
        .drop("candidate_no")
    )


def _build_rule_index(files_df: DataFrame, rule: str) -> DataFrame:
    """Map each join `key` of a rule to a file, taking the lexicographically first path if several share the key."""
    if rule in ("exact", "root"):
        eligible_df = (
            files_df
            if rule == "exact"
            else files_df.filter("NOT contains(file_path, '/')")
        )
        return eligible_df.selectExpr("file_path AS key", f"file_path AS _by_{rule}")
    key = MATCH_RULES[rule](F.col("file_path")).alias("key")
    return (
        files_df.filter(has_image_extension("file_path"))
        .groupBy(key)
        .agg(F.min("file_path").alias(f"_by_{rule}"))
    )


def repair_paths(
    df: DataFrame,
    files_df: DataFrame,
    path_col: str = "image_path",
    rules: Sequence[str] = tuple(MATCH_RULES),
) -> DataFrame:
    """Resolve possibly stale paths, adding the matched file as `photo_path` and the rule used as `matched_by`.

    Only rows unmatched by the first rule go through the joins for the fallback rules.
    """

    def apply_rule(pending_df: DataFrame, rule: str) -> DataFrame:
        # Spark would otherwise infer this filter for the matched branch only, preventing shuffle reuse across branches.
        index_df = _build_rule_index(files_df, rule).filter(f"_by_{rule} IS NOT NULL")
        return lookup_join(
            pending_df, MATCH_RULES[rule](F.col("_wanted")), index_df, "key"
        )

    primary_rule, *fallback_rules = rules
    primary_df = apply_rule(
        df.withColumn("_wanted", F.when(base_name(path_col) != "", F.col(path_col))),
        primary_rule,
    )
    fallback_df = reduce(
        apply_rule, fallback_rules, primary_df.filter(f"_by_{primary_rule} IS NULL")
    )
    combined_df = fallback_df.unionByName(
        primary_df.filter(f"_by_{primary_rule} IS NOT NULL"), allowMissingColumns=True
    )
    when_clauses = " ".join(
        f"WHEN _by_{rule} IS NOT NULL THEN '{rule}'" for rule in rules
    )
    return combined_df.select(
        *df.columns,
        F.expr(f"CASE {when_clauses} ELSE 'none' END AS matched_by"),
        F.coalesce(*[f"_by_{rule}" for rule in rules]).alias("photo_path"),
    )


def with_resolved_paths(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep rows with a high-confidence file match and replace `image_path` with the resolved path."""
    repaired_df = repair_paths(df, files_df, rules=HIGH_CONFIDENCE_RULES).filter(
        "photo_path IS NOT NULL"
    )
    return repaired_df.withColumn("image_path", F.col("photo_path")).select(*df.columns)


def resolution_counts(
    repaired_df: DataFrame, label_col: str = "true_label"
) -> DataFrame:
    """Count total rows, exact matches, unresolved rows and resolved rows of each class per split."""
    return repaired_df.groupBy("split").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(matched_by = 'exact') AS n_exact"),
        F.expr("count_if(photo_path IS NULL) AS n_unresolved"),
        F.expr(f"count_if(photo_path IS NOT NULL AND {label_col} = 1) AS n_positive"),
        F.expr(f"count_if(photo_path IS NOT NULL AND {label_col} = 0) AS n_negative"),
    )


def sample_paths(examples_df: DataFrame, files_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the first `n` recorded paths per split and whether each exists, to help spot a misconfigured root."""
    paths_df = examples_df.filter("image_path IS NOT NULL").select(
        "split", "example_id", "image_path"
    )
    return (
        with_exists_flag(
            top_n_per_group(paths_df, ["split"], "example_id", n=n), files_df
        )
        .groupBy("split")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(example_id, image_path, exists))) AS samples"
            )
        )
        .selectExpr(
            "split",
            "samples.image_path AS sample_paths",
            "samples.exists AS sample_exists",
        )
    )
