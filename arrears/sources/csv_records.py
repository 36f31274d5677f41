"""Parallel reader for CSV files with headers, including multiline and malformed records.

In multiline mode Spark reads each file in a single task, and an unclosed quote consumes the lines
that follow it. This module reads each file as lines, in splits, and then merges multiline records
only if they are entirely well formed. Otherwise the lines remain separate, so a malformed line
does not corrupt other records.

Files are processed in natural sort order by name, so ``part-2`` precedes ``part-10``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    col,
    collect_set,
    count_if,
    every,
    expr,
    lit,
    nullifzero,
    regexp_replace,
    struct,
)

from arrears.functions.csv_fields import (
    split_raw_fields,
    unquote_sql,
    parse_csv_records,
)
from arrears.operators.dedup import union_all
from arrears.operators.measures import position, lag, running, running_max
from arrears.operators.sizing import broadcast_if_small, is_small
from arrears.operators.skew import skew_aware_join
from arrears.operators.slices import ordered_groups, with_window_measures
from arrears.operators.windows import number_rows_across_partitions
from arrears.sources.scratch import materialize

# Two stray quotes can make several records look like one multiline record. A span is rejected if it
# has more interior lines than this and each of them is a complete record on its own.
MAX_AMBIGUOUS_SPANS = 3

# Columns that track a record's source position until it is assigned a record number.
POSITION_COLUMNS = ("_file", "_block", "_row", "_headed")

_IS_BLANK = r"record IN ('', '\r')"
_STRIP_TRAILING_CR = (
    r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
)
_HAS_ODD_QUOTES = (
    """if(contains(record, '"'), regexp_count(record, '"') % 2 = 1, false)"""
)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their positions. ``_row`` is consecutive over a split's non-blank lines.

    Positions are valid only within one scan, because another scan may split the files differently.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS record",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
    )
    return lines.selectExpr(
        "*",
        "monotonically_increasing_id() AS _line",
        f"if({_IS_BLANK}, NULL, monotonically_increasing_id()) AS _row",
        f"{_HAS_ODD_QUOTES} AS _odd",
    )


def _count_delimiters(starts_in_quotes: str, ends_in_quotes: str) -> Column:
    """Count a line's field delimiters given its quote state; null if the quoting is invalid."""
    prefix = f"""if({starts_in_quotes}, '"', '')"""
    body = f"""if({ends_in_quotes}, record || '"', {_STRIP_TRAILING_CR})"""
    return array_size(split_raw_fields(expr(f"{prefix} || {body}"))) - 1


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's field count (``width``), column indices (``places``) and multiline flag.

    Name matching ignores case and underscores, so ``numCDA`` matches ``num_cda``.
    """
    can_open, can_close = (
        col("_odd") & _count_delimiters(*quote_state).isNotNull()
        for quote_state in (("false", "true"), ("true", "false"))
    )
    # collect_set makes Spark use hash aggregation for the header text instead of sorting all lines.
    headers = (
        lines.where("_row IS NOT NULL")
        .groupBy("_file")
        .agg(
            expr("min_by(record, if(_block = 0, _line, NULL)) AS record"),
            collect_set(struct(can_open.alias("open"), can_close.alias("close"))).alias(
                "can"
            ),
        )
    )
    normalized_names = (
        f"transform(names, name -> lower(replace({unquote_sql('name')}, '_')))"
    )
    indices = (
        array_position("names", name.replace("_", "").lower()) for name in columns
    )
    return (
        headers.withColumn("names", split_raw_fields(expr(_STRIP_TRAILING_CR)))
        .withColumn("names", expr(normalized_names))
        .select(
            "_file",
            expr("array_max(can.open) AND array_max(can.close) AS _may_span"),
            array_size("names").alias("width"),
            array(*(nullifzero(index.cast("int")) for index in indices)).alias(
                "places"
            ),
        )
    )


def _materialize_data_lines(lines: DataFrame) -> DataFrame:
    """Materialize lines to keep their positions stable across scans, then drop the headers."""
    lines = materialize(lines)
    non_blank = lines.where("_row IS NOT NULL AND _block = 0")
    headers = materialize(
        non_blank.groupBy("_file").agg(F.min("_line").alias("_line")).drop("_file")
    )
    return lines.join(broadcast_if_small(headers), "_line", "anti")


def _select_valid_spans(candidates: DataFrame) -> DataFrame:
    """Return the candidate spans that form valid multiline records.

    Adjacent candidates overlap by one line, so only alternate spans in a well-formed run are kept.
    Selection starts from the last span, because a truncated line can only open a span.
    """
    is_inner = expr("NOT (_opens OR _closes) AND _row IS NOT NULL")
    is_complete = _count_delimiters("false", "false").eqNullSafe(
        nullifzero(col("width") - 1)
    )
    well_formed = (
        candidates.withColumn("commas", _count_delimiters("NOT _opens", "NOT _closes"))
        .groupBy("_span", "width")
        .agg(
            expr("any(_closes) AND every(commas IS NOT NULL) AS closed"),
            expr("sum(commas) + 1 AS fields"),
            (
                every(is_complete | ~is_inner)
                & (count_if(is_inner) > MAX_AMBIGUOUS_SPANS)
            ).alias("swallows"),
        )
        .where("closed AND fields = width AND NOT swallows")
        .selectExpr("_span", "_span._file AS file", "-_span.number AS back")
    )
    span_runs = (
        ordered_groups(well_formed, ["file"], ["back"])
        .measure(neighbour=lag("back"))
        .measure(run=running_max("if(neighbour <=> back - 1, NULL, back)"))
    )
    return materialize(span_runs.rows.where("(back - run) % 2 = 0").select("_span"))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record and renumber the records within each file.

    A multiline record spans from one line with an odd number of quotes to the next such line.
    """
    counted = with_window_measures(
        lines, ["_file"], ["_block", "_line"], _odds=running("int(_odd)")
    )
    candidates = (
        materialize(counted.where("_odds > 0"))
        .selectExpr(
            "*", "explode(if(_odd, array(false, true), array(false))) AS _closes"
        )
        .selectExpr(
            "*",
            "_odd AND NOT _closes AS _opens",
            "struct(_file, _odds - int(_closes) AS number) AS _span",
        )
        .where("_span.number > 0")
    )
    span_lines = materialize(
        skew_aware_join(
            candidates, _select_valid_spans(candidates), "_span", "semi", "_line"
        )
    )
    merged = (
        span_lines.groupBy("_file", "_span", "width", "places")
        .agg(expr("sort_array(collect_list(struct(_block, _line, record))) AS lines"))
        .selectExpr("*", "lines[0]._block AS _block", "lines[0]._line AS _line")
        .withColumn("record", array_join("lines.record", "\n"))
    )
    single_lines = lines.join(
        broadcast_if_small(span_lines.select("_line")), "_line", "anti"
    )
    columns = ["_file", "_block", "_line", "record", "width", "places"]
    records = merged.select(columns).union(
        single_lines.where("_row IS NOT NULL").select(columns)
    )
    return materialize(
        with_window_measures(records, ["_file"], ["_block", "_line"], _row=position())
    )


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    required: Sequence[str] = (),
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Read CSV records as ``line_no`` (1-based), raw ``record``, ``malformed`` and ``columns``.

    A record is malformed if its quoting is invalid or its field count differs from its file's
    header. Blank lines between records are skipped. Raises ``ValueError`` if a header is missing
    a ``required`` column or contains none of the requested columns.

    Records are parsed once, stored by ``materialize_fn`` and numbered as they are read back. The
    callback may replace the data columns but must preserve ``POSITION_COLUMNS``.
    """
    lines = _read_lines(spark, path)
    metrics = Observation()
    missing = [
        f"if(places[{columns.index(name)}] IS NULL, '{name}', NULL)"
        for name in required
    ]
    missing.append(
        "if(exists(places, place -> place IS NOT NULL), NULL, 'every column')"
    )
    error_sql = f"max(_file || ' lacks ' || coalesce({', '.join(missing)})) AS fault"
    headers = materialize(
        _parse_headers(lines, columns).observe(
            metrics, expr(error_sql), expr("any(_may_span) AS spans")
        )
    )
    if metrics.get.get("fault"):
        raise ValueError(f"the header of {metrics.get['fault']}")
    records = skew_aware_join(lines, headers, "_file", "inner", "_line")
    flagged = records.withColumn("_headed", expr("_block = 0"))
    if metrics.get.get("spans"):
        merged = _merge_multiline_records(
            _materialize_data_lines(records.where("_may_span"))
        )
        headerless = merged.withColumn("_headed", lit(False))
        flagged = union_all([flagged.where("NOT _may_span"), headerless])
    non_blank = flagged.where("_row IS NOT NULL").withColumn(
        "record", expr(_STRIP_TRAILING_CR)
    )
    parsed = parse_csv_records(non_blank, "record", columns)
    materialized = materialize_fn(
        parsed.select(*POSITION_COLUMNS, "record", "malformed", *columns)
    )
    padded_path = regexp_replace("_file", r"\d+", "0" * 20 + "$0")
    sort_keys = [regexp_replace(padded_path, r"0*(\d{20,})", "$1"), "_file", "_block"]
    numbered = number_rows_across_partitions(
        materialized, "line_no", ["_file", "_block"], sort_keys, "_headed"
    )
    numbered = numbered.drop(*POSITION_COLUMNS)
    # Spark overestimates join sizes, so materialize small lookup tables to get accurate statistics.
    return materialize(numbered) if is_small(materialized) else numbered
