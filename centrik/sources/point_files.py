"""Headerless point files: `v1,...,vd,label` lines, one point per line.

A data set is one `.dat` file or one `NAME.csv/` folder of `part-NNNNN`
files read together. The last field is always the label (kept as text, even
when numeric); the other fields are the features.

Parsing rules, applied to every non-blank line:

* split on ','; every field is stripped of surrounding space, tab, CR, LF;
* a feature must be a finite decimal number: optional sign, digits with an
  optional fraction, optional exponent; `nan`, `inf` and empty fields fail;
* the data set's dimension is the most common feature count among lines
  whose features all parse (ties: the smaller count);
* a line is valid when it has at least one feature, all of them parse and
  their count equals the dimension.

Rejected lines get the first reason that applies: featureless (fewer than
two fields), not_a_number, not_finite, ragged.

Numbering follows file order (file name, then position in the file) without
sending a data set to one task: lines are counted per block of a file, the
small table of block counts gets running offsets, and each line adds its
rank within its block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.operators.numbering import running_totals
from centrik.session import new_run_dir

# Characters stripped from both ends of every field.
STRIP_CHARS = " \t\r\n"
# Finite decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings of non-finite values (compared case-insensitively).
NON_FINITE_RE = r"^[+-]?(nan|inf|infinity)$"
# A trailing part-file component of a file name.
PART_SUFFIX_RE = r"/part-[0-9]+$"

LINES_PER_BLOCK = 1 << 16


def strip_field(c: Column) -> Column:
    return F.btrim(c, F.lit(STRIP_CHARS))


def dataset_of(file_name: Column) -> Column:
    """The data set a file belongs to: its name without a '/part-NNNNN' suffix."""
    return F.regexp_replace(file_name, PART_SUFFIX_RE, "")


def drop_empty_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Removes null and empty lines; whitespace-only lines stay."""
    return lines.where(F.col(col).isNotNull() & (F.col(col) != F.lit("")))


def is_number(t: Column) -> Column:
    return t.rlike(NUMBER_RE)


def is_non_finite(t: Column) -> Column:
    return F.lower(t).rlike(NON_FINITE_RE)


def parse_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Adds label, n_features, parse_reason and features to every line.

    Staged projections: fields are split and stripped once, every token is
    classified once (number, non-finite spelling, or other), and only lines
    whose tokens are all numbers are cast.
    """
    staged = lines.withColumn("_fields", F.split(F.col(col), ",", -1))
    n_fields = F.size("_fields")
    staged = staged.select(
        "*",
        strip_field(F.element_at("_fields", -1)).alias("label"),
        (n_fields - 1).alias("n_features"),
        F.transform(F.slice("_fields", 1, F.greatest(n_fields - 1, F.lit(0))), strip_field).alias("_toks"),
    )
    token_class = F.transform(
        "_toks",
        lambda t: F.when(is_number(t), F.lit(0)).when(is_non_finite(t), F.lit(1)).otherwise(F.lit(2)),
    )
    staged = staged.withColumn("_cls", F.when(F.col("n_features") >= 1, token_class))
    first = (
        F.when(F.col("n_features") < 1, F.lit("featureless"))
        .when(F.array_contains("_cls", 2), F.lit("not_a_number"))
        .when(F.array_contains("_cls", 1), F.lit("not_finite"))
    )
    staged = staged.withColumn("_first", first)
    values = F.when(
        F.col("_first").isNull() & F.col("_toks").isNotNull(),
        F.transform("_toks", lambda t: t.cast("double")),
    )
    staged = staged.withColumn("_values", values)
    overflow = F.exists("_values", lambda v: F.abs(v) == F.lit(float("inf")))
    reason = F.when(F.col("_first").isNotNull(), F.col("_first")).when(overflow, F.lit("not_finite"))
    staged = staged.withColumn("parse_reason", reason)
    return staged.select(
        *lines.columns,
        "label",
        "n_features",
        "parse_reason",
        F.when(F.col("parse_reason").isNull(), F.col("_values")).alias("features"),
    )


def dataset_dimensions(parsed: DataFrame, group_col: str = "dataset") -> DataFrame:
    """(group, dim): most common feature count among parsing lines, ties smaller.

    Count and feature count are packed into one long (count in the high bits,
    the complement of the feature count in the low 24 bits), so the mode is a
    plain max that aggregates partially on the map side.
    """
    counts = (
        parsed.where(F.col("features").isNotNull())
        .groupBy(group_col, "n_features")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    low = F.lit((1 << 24) - 1)
    packed = F.shiftleft(F.col("n").cast("long"), 24) + (low - F.col("n_features").cast("long"))
    best = counts.groupBy(group_col).agg(F.max(packed).alias("b"))
    return best.select(group_col, (low - F.col("b").bitwiseAND(low)).cast("int").alias("dim"))


def consecutive_index(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    name: str,
    block_of: Column,
    file_col: str | None = None,
) -> DataFrame:
    """Adds `name` = 0-based rank within `group_cols` in `order_cols` order.

    `block_of` splits the ordering into blocks of bounded size (it must be
    non-decreasing along the order within a group, e.g. a file name plus a
    line block). Counting per block and summing offsets over the small block
    table keeps every window partition bounded, however large a group is.
    With `file_col` (the leading order column) offsets are taken in two
    levels, per file within the group and per block within the file, so no
    window ever spans all blocks of a large group.
    """
    staged = df.withColumn("_blk", block_of)
    if file_col is None:
        blocks = staged.groupBy(*group_cols, "_blk").agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy(*group_cols).orderBy("_blk") if group_cols else Window.orderBy("_blk")
        offsets = blocks.select(*group_cols, "_blk", (F.sum("_n").over(w) - F.col("_n")).alias("_off"))
    else:
        blocks = staged.groupBy(*group_cols, file_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
        files = blocks.groupBy(*group_cols, file_col).agg(F.sum("_n").alias("_fn"))
        if group_cols:
            wf = Window.partitionBy(*group_cols).orderBy(file_col)
            file_off = files.select(*group_cols, file_col, (F.sum("_fn").over(wf) - F.col("_fn")).alias("_foff"))
        else:
            file_off = running_totals(files, file_col, "_fn", "_foff").drop("_fn")
        wb = Window.partitionBy(*group_cols, file_col).orderBy("_blk")
        block_off = blocks.select(
            *group_cols, file_col, "_blk", (F.sum("_n").over(wb) - F.col("_n")).alias("_boff")
        )
        offsets = block_off.join(file_off, [*group_cols, file_col], "inner").select(
            *group_cols, "_blk", (F.col("_foff") + F.col("_boff")).alias("_off")
        )
    within = Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols)
    ranked = staged.withColumn("_rank", F.row_number().over(within) - 1)
    return (
        ranked.join(offsets, [*group_cols, "_blk"], "inner")
        .withColumn(name, (F.col("_off") + F.col("_rank")).cast("long"))
        .drop("_blk", "_off", "_rank")
    )


def file_block(file_col: str = "file_name", line_col: str = "line_no") -> Column:
    """Block key for point-file lines: (file name, line number div block size)."""
    return F.struct(F.col(file_col), F.floor(F.col(line_col) / F.lit(LINES_PER_BLOCK)).cast("long"))


def classify_lines(lines: DataFrame, dataset_col: Column | None = None) -> DataFrame:
    """Every point line with dataset, skipped flag, parse result, dim and reason.

    `lines` has (line_id, file_name, line_no, line). `reason` is null for a
    valid line and for a skipped (null or empty) line.
    """
    ds = dataset_col if dataset_col is not None else dataset_of(F.col("file_name"))
    staged = lines.withColumn("dataset", ds).withColumn(
        "skipped", F.col("line").isNull() | (F.col("line") == F.lit(""))
    )
    # parsed once and written as columns: the dimension aggregate, the validity
    # join and the numbering each read only what they need
    spark = lines.sparkSession
    parsed = spark.read.parquet(write_parquet(parse_lines(staged), new_run_dir(spark, "parsed-lines")))
    dims = dataset_dimensions(parsed.where(~F.col("skipped")))
    # lines meet their data set's dimension block by block, so that a large
    # data set is never brought to one task
    blocked = parsed.withColumn("_blk", file_block())
    block_dims = blocked.select("dataset", "_blk").distinct().join(dims, "dataset", "left")
    joined = blocked.join(block_dims, ["dataset", "_blk"], "left").drop("_blk")
    reason = F.when(~F.col("skipped"), F.coalesce(
        F.col("parse_reason"), F.when(F.col("n_features") != F.col("dim"), F.lit("ragged"))
    ))
    return joined.withColumn("reason", reason)


def valid_points(classified: DataFrame) -> DataFrame:
    """Valid lines numbered per data set: line_id, dataset, point_index, features, label."""
    ok = classified.where(~F.col("skipped") & F.col("reason").isNull())
    numbered = consecutive_index(
        ok, ["dataset"], ["file_name", "line_no", "line_id"], "point_index", file_block(), "file_name"
    )
    return numbered.select("line_id", "dataset", "point_index", "features", "label")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Non-blank lines that cannot become points, with the first reason."""
    return classified.where(~F.col("skipped") & F.col("reason").isNotNull()).select(
        "line_id", "dataset", "line_no", "line", "reason"
    )


def normalized_features(col: str = "features") -> Column:
    """Features with -0.0 turned into 0.0, so equal vectors compare equal."""
    return F.transform(F.col(col), lambda x: x + F.lit(0.0))


def dataset_profile(classified: DataFrame) -> DataFrame:
    """Per data set: files, lines, skipped, valid, rejected, dim, distinct vectors and labels."""
    valid = F.col("reason").isNull() & ~F.col("skipped")
    counts = classified.groupBy("dataset").agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("skipped").cast("long")).alias("skipped"),
        F.sum(valid.cast("long")).alias("valid"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("rejected"),
        F.max("dim").alias("dim"),
        F.countDistinct(F.when(valid, F.col("label"))).alias("distinct_labels"),
    )
    vectors = (
        classified.where(valid)
        .select("dataset", normalized_features().alias("v"))
        .distinct()
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("distinct_vectors"))
    )
    return counts.join(vectors, "dataset", "left").select(
        "dataset",
        "files",
        "lines",
        "skipped",
        "valid",
        "rejected",
        F.col("dim").cast("int").alias("dim"),
        F.coalesce("distinct_vectors", F.lit(0)).cast("long").alias("distinct_vectors"),
        "distinct_labels",
    )


def read_point_folder(
    spark: SparkSession, path: str, schema: str | None = None, file_pattern: str | None = None
) -> DataFrame:
    """Text files under `path` as point lines, in file order. With `file_pattern`,
    only files whose names match it, from any folder below `path`.

    Returns (line_id, file_name, line_no, line) plus any partition columns.
    Within one split Spark reads lines in order, so a line's order key is
    (file, split start, position in the partition); numbering follows that
    key without bringing a file to one task.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    if file_pattern:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", file_pattern)
    raw = reader.text(path)
    extra = [c for c in raw.columns if c != "value"]
    raw = raw.select(
        F.col("value").alias("line"),
        *extra,
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    numbered = consecutive_index(raw, ["file_name"], ["_start", "_pos"], "line_no", F.col("_start"))
    return numbered.select(
        F.xxhash64("file_name", "line_no").alias("line_id"),
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        *extra,
    )


def format_point_lines(points: DataFrame) -> Column:
    """`v1,...,vd,label` text for every point (shortest round-trip doubles)."""
    return F.concat_ws(",", F.col("features").cast("array<string>"), F.col("label"))


class MalformedPointFile(ValueError):
    """Raised by a strict read when some non-blank line cannot become a point."""


def read_points(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Points (id, features, label) from a folder of headerless point files.

    Blank lines are skipped and ids run 0..n-1 in file order. With `strict`,
    any malformed, ragged, featureless or non-finite line fails the read with
    its reason; otherwise such lines are left out.
    """
    lines = read_point_folder(spark, path)
    classified = classify_lines(lines, dataset_col=F.lit(path))
    if strict:
        bad = rejected_lines(classified).select("line_no", "line", "reason").limit(5).collect()
        if bad:
            detail = "; ".join(f"line {r['line_no']}: {r['reason']} ({r['line']!r})" for r in bad)
            raise MalformedPointFile(f"{path}: {detail}")
    return valid_points(classified).select(F.col("point_index").alias("id"), "features", "label")
