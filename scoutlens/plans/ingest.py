"""Ingest of the raw export files: typed scores, typed verdicts, quarantine.

Each ingest writes its typed table and a quarantine of rejected lines, keyed by
(file_name, line_no), under a work folder, and returns the typed table. Only keys
that a table doesn't hold yet are written, so running it again over the same
folder, or resuming after a stop, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.operators.reshape import pivot_mean
from scoutlens.operators.scaling import fit_scaler
from scoutlens.plans.features import PROFILE_KEY, attribute_columns, complete_rows, encode_labels
from scoutlens.session import path_exists, scratch_path
from scoutlens.sources import exports as X
from scoutlens.sources.tables import ASSESSMENT_KEY, Tables

LINE_KEY = ["file_name", "line_no"]
LABEL_CODES = {"average": 0, "highlighted": 1}
TYPED = {X.SCORE_KIND: ("ratings", X.typed_ratings), X.VERDICT_KIND: ("potential_labels", X.typed_verdicts)}


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.classify(X.prepared_lines(Tables(spark, data_dir).export_lines))


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append rows whose key the parquet table at ``path`` does not hold yet.

    Each append is one job whose output is committed as a whole, so a stop
    before the commit leaves the table as it was and a rerun writes the rest.
    """
    if path_exists(spark, f"{path}/_SUCCESS"):
        rows = rows.join(spark.read.parquet(path).select(*key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def ingest_exports(spark: SparkSession, lines: DataFrame, out_dir: str, kinds: tuple[str, ...] = tuple(TYPED)) -> None:
    """Write the typed table of each file kind, and its rejected lines under ``quarantine_<table>``."""
    for kind in kinds:
        name, typed = TYPED[kind]
        classified = X.classify(X.prepared_lines(lines.where(F.col("file_name").contains(f"{kind}_"))))
        append_new_keys(spark, typed(classified), f"{out_dir}/{name}", LINE_KEY)
        append_new_keys(spark, X.rejected_lines(classified), f"{out_dir}/quarantine_{name}", LINE_KEY)


def _ingested(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "ingest")
    ingest_exports(spark, Tables(spark, data_dir).export_lines, out_dir, (kind,))
    return spark.read.parquet(f"{out_dir}/{TYPED[kind][0]}")


def ingest_rating_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted score lines as typed rating rows with their file and line number."""
    return _ingested(spark, data_dir, X.SCORE_KIND, out_dir)


def ingest_label_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted verdict lines as typed rows with normalized label text."""
    return _ingested(spark, data_dir, X.VERDICT_KIND, out_dir)


def build_features_from_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The standardized outfield feature table, straight from the landed score and verdict files.

    Writes the typed tables, the quarantines and the ``features`` table under ``out_dir``.
    """
    t = Tables(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "export-features")
    ingest_exports(spark, t.export_lines, out_dir)
    scores = spark.read.parquet(f"{out_dir}/ratings").drop(*LINE_KEY)
    verdicts = spark.read.parquet(f"{out_dir}/potential_labels").drop(*LINE_KEY)
    pairs = scores.join(verdicts, ASSESSMENT_KEY).where(
        (F.col("position_id") != 1) & F.col("potential_label").isin(list(LABEL_CODES))
    )
    ids = t.catalog.outfield
    profiles = pivot_mean(complete_rows(pairs, ids), PROFILE_KEY, "attribute_id", "attribute_value", ids)
    profiles.write.mode("overwrite").parquet(f"{out_dir}/profiles")
    profiles = spark.read.parquet(f"{out_dir}/profiles")
    scaled = fit_scaler(profiles, attribute_columns(ids)).transform(encode_labels(profiles, LABEL_CODES))
    scaled.write.mode("overwrite").parquet(f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that neither ingest accepts, with the reason."""
    return X.rejected_lines(_classified(spark, data_dir))


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of the score and verdict exports, inferred from content."""
    return X.inferred_types(X.prepared_lines(Tables(spark, data_dir).export_lines))


# ---------------------------------------------------------------- reference SQL

_PARSED_LINES_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM export_lines),
s AS (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS text FROM l),
h AS (SELECT file_name, text AS header FROM s WHERE line_no = 1),
p AS (
  SELECT s.file_name, s.line_no, s.line, s.text, h.header,
         CASE WHEN contains(s.file_name, 'scout_attributes_') THEN 'scout_attributes'
              WHEN contains(s.file_name, 'potential_labels_') THEN 'potential_labels' END AS kind,
         list_transform(string_split(s.text, ';'), lambda x:
           CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END) AS f,
         (s.text = '' OR s.text IS NOT DISTINCT FROM h.header) AS skipped
  FROM s LEFT JOIN h USING (file_name)),
c AS (
  SELECT *,
    CASE
      WHEN skipped THEN 'skipped'
      WHEN kind IS NULL OR len(f) <> CASE kind WHEN 'scout_attributes' THEN 8 ELSE 5 END THEN 'field_count'
      WHEN kind = 'scout_attributes'
       AND list_bool_and(list_transform(f[1:7], lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
       AND (f[8] = '' OR lower(f[8]) = 'n/a'
            OR (regexp_full_match(f[8], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(f[8] AS DOUBLE) IS NOT NULL))
        THEN 'accepted'
      WHEN kind = 'potential_labels'
       AND list_bool_and(list_transform(f[1:4], lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
       AND lower(f[5]) IN ('', 'average', 'highlighted', 'below_average')
        THEN 'accepted'
      ELSE 'bad_field'
    END AS status
  FROM p)
"""

INGEST_RATING_EXPORTS_SQL = _PARSED_LINES_SQL + """
SELECT file_name, line_no,
       CAST(f[1] AS BIGINT) AS task_response_id, CAST(f[2] AS BIGINT) AS match_id,
       CAST(f[3] AS BIGINT) AS evaluator_id, CAST(f[4] AS BIGINT) AS player_id,
       CAST(f[5] AS BIGINT) AS position_id, CAST(f[6] AS BIGINT) AS analysis_id,
       CAST(f[7] AS BIGINT) AS attribute_id,
       CASE WHEN f[8] = '' OR lower(f[8]) = 'n/a' THEN NULL ELSE CAST(f[8] AS DOUBLE) END AS attribute_value
FROM c WHERE kind = 'scout_attributes' AND status = 'accepted'
"""

INGEST_LABEL_EXPORTS_SQL = _PARSED_LINES_SQL + """
SELECT file_name, line_no,
       CAST(f[1] AS BIGINT) AS task_response_id, CAST(f[2] AS BIGINT) AS match_id,
       CAST(f[3] AS BIGINT) AS evaluator_id, CAST(f[4] AS BIGINT) AS player_id,
       CASE WHEN f[5] = '' THEN NULL ELSE lower(f[5]) END AS potential_label
FROM c WHERE kind = 'potential_labels' AND status = 'accepted'
"""

QUARANTINE_EXPORT_LINES_SQL = _PARSED_LINES_SQL + """
SELECT file_name, line_no, line, status AS reason FROM c WHERE status IN ('field_count', 'bad_field')
"""
