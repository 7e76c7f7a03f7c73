"""Parser for the raw ';'-separated export files, as landed line by line.

Each export file arrives as rows of (file_name, line_no, line). Score files
(``scout_attributes_*``) carry one task response; verdict files
(``potential_labels_*``) one match day. Line 1 of every file is its header.

Parsing is a pipeline of built-in string functions (split, trim, regex
checks, try_cast) in the scan stage; the only shuffle is the one that brings
each file's header next to its lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_EXPORT_COLUMNS = [
    "task_response_id", "match_id", "evaluator_id", "player_id",
    "position_id", "analysis_id", "attribute_id", "attribute_value",
]
LABEL_EXPORT_COLUMNS = ["task_response_id", "match_id", "evaluator_id", "player_id", "potential_label"]

SCORE_KIND = "scout_attributes"
VERDICT_KIND = "potential_labels"
KIND_COLUMNS = {SCORE_KIND: RATING_EXPORT_COLUMNS, VERDICT_KIND: LABEL_EXPORT_COLUMNS}

INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
VERDICT_TEXTS = ["average", "highlighted", "below_average"]


def file_kind(file_name: Column) -> Column:
    return F.when(file_name.contains(SCORE_KIND + "_"), F.lit(SCORE_KIND)).when(
        file_name.contains(VERDICT_KIND + "_"), F.lit(VERDICT_KIND)
    )


def strip_line(line: Column) -> Column:
    """Drop one trailing carriage return, then one leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^\ufeff", "")


def clean_field(field: Column) -> Column:
    """Trim blanks and one pair of enclosing double quotes."""
    t = F.trim(field)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def as_integer(text: Column) -> Column:
    """BIGINT when the text is a base-10 integer within 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_integer(text: Column) -> Column:
    return as_integer(text).isNotNull()


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN) & text.try_cast("double").isNotNull()


def is_empty_value(text: Column) -> Column:
    return (text == "") | (F.lower(text) == "n/a")


def file_headers(lines: DataFrame) -> DataFrame:
    """file_name and header of each file whose first line is among ``lines``."""
    first = lines.where(F.col("line_no") == 1).dropDuplicates(["file_name"])
    return first.select("file_name", strip_line(F.col("line")).alias("header"))


def prepared_lines(export_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Stored lines, one per (file_name, line_no), with text, kind, header and fields.

    ``skipped`` marks empty lines and lines equal to the file's header. Headers
    come from the lines themselves unless given.
    """
    lines = export_lines.dropDuplicates(["file_name", "line_no"]).withColumn("text", strip_line(F.col("line")))
    headers = file_headers(export_lines) if headers is None else headers
    joined = lines.join(headers, "file_name", "left")
    fields = F.split(F.col("text"), ";", -1)
    return joined.select(
        "file_name",
        "line_no",
        "line",
        "text",
        "header",
        file_kind(F.col("file_name")).alias("kind"),
        F.transform(fields, clean_field).alias("fields"),
        ((F.col("text") == "") | F.col("text").eqNullSafe(F.col("header"))).alias("skipped"),
    )


def _field(i: int) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def rating_line_ok(n_fields: int = 8) -> Column:
    ints = [is_integer(_field(i)) for i in range(n_fields - 1)]
    v = _field(n_fields - 1)
    return _all(ints) & (is_empty_value(v) | is_decimal(v))


def verdict_line_ok(n_fields: int = 5) -> Column:
    ints = [is_integer(_field(i)) for i in range(n_fields - 1)]
    label = F.lower(_field(n_fields - 1))
    return _all(ints) & ((label == "") | label.isin(VERDICT_TEXTS))


def classify(prepared: DataFrame) -> DataFrame:
    """Add ``status``: skipped, accepted, field_count or bad_field (per file kind)."""
    n = F.size("fields")
    is_score = F.col("kind") == SCORE_KIND
    is_verdict = F.col("kind") == VERDICT_KIND
    expected_n = F.when(is_score, F.lit(len(RATING_EXPORT_COLUMNS))).when(is_verdict, F.lit(len(LABEL_EXPORT_COLUMNS)))
    ok = F.when(is_score, rating_line_ok()).when(is_verdict, verdict_line_ok())
    status = (
        F.when(F.col("skipped"), "skipped")
        .when(expected_n.isNull() | (n != expected_n), "field_count")
        .when(F.coalesce(ok, F.lit(False)), "accepted")
        .otherwise("bad_field")
    )
    return prepared.withColumn("status", status)


def typed_ratings(classified: DataFrame) -> DataFrame:
    rows = classified.where((F.col("kind") == SCORE_KIND) & (F.col("status") == "accepted"))
    v = _field(7)
    return rows.select(
        "file_name",
        "line_no",
        *[as_integer(_field(i)).alias(c) for i, c in enumerate(RATING_EXPORT_COLUMNS[:7])],
        F.when(is_empty_value(v), F.lit(None).cast("double")).otherwise(v.try_cast("double")).alias("attribute_value"),
    )


def typed_verdicts(classified: DataFrame) -> DataFrame:
    rows = classified.where((F.col("kind") == VERDICT_KIND) & (F.col("status") == "accepted"))
    label = F.lower(_field(4))
    return rows.select(
        "file_name",
        "line_no",
        *[as_integer(_field(i)).alias(c) for i, c in enumerate(LABEL_EXPORT_COLUMNS[:4])],
        F.when(label == "", F.lit(None).cast("string")).otherwise(label).alias("potential_label"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status").isin("field_count", "bad_field")).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def inferred_types(prepared: DataFrame) -> DataFrame:
    """Column types of each file kind inferred from its data lines.

    Only lines with the header's field count take part; empty values and
    'n/a' are ignored. BIGINT if every value is an integer, DOUBLE if every
    value is a decimal number, else STRING (also when no value is left).
    """
    header_fields = F.transform(F.split(F.col("header"), ";", -1), clean_field)
    typed = prepared.where(F.col("kind").isNotNull() & ~F.col("skipped") & F.col("header").isNotNull())
    typed = typed.where(F.size("fields") == F.size(header_fields))
    cells = typed.select("kind", F.posexplode("fields").alias("pos", "value")).where(~is_empty_value(F.col("value")))
    per = cells.groupBy("kind", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~is_integer(F.col("value")), True)).alias("n_not_int"),
        F.count(F.when(~is_decimal(F.col("value")), True)).alias("n_not_dec"),
    )
    # The header of each kind: the most common line-1 text of its files.
    headers = (
        prepared.where(F.col("kind").isNotNull() & (F.col("line_no") == 1))
        .groupBy("kind", "text").agg(F.count(F.lit(1)).alias("c"))
        .groupBy("kind").agg(F.max_by("text", F.struct("c", "text")).alias("header"))
    )
    names = headers.select("kind", F.posexplode(F.transform(F.split(F.col("header"), ";", -1), clean_field)).alias("pos", "column_name"))
    out = names.join(per, ["kind", "pos"], "left")
    inferred = (
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, "STRING")
        .when(F.col("n_not_int") == 0, "BIGINT")
        .when(F.col("n_not_dec") == 0, "DOUBLE")
        .otherwise("STRING")
    )
    return out.select(
        F.col("kind").alias("file_kind"),
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        inferred.alias("inferred_type"),
    )
