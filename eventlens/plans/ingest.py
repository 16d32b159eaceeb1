"""Ingest jobs: raw logs in, typed tables and quarantine tables out.

Each job parses its log once and writes a single Parquet dataset partitioned
by ``route`` (``parsed`` or ``quarantine``), so the two tables cost one scan
and one write. Parsed rows do not repeat their line; it is kept for rejected
ones. Line counts per route are gathered during that write with ``observe``,
without a second pass, and stored as a table of one row beside the dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlens.session import job_dir
from eventlens.sources import logs
from eventlens.sources.tables import load


@dataclass
class IngestResult:
    parsed_path: str
    quarantine_path: str
    counts_path: str
    parsed_lines: int
    quarantined_lines: int


def write_routed(parsed: DataFrame, columns: list[str], out: str) -> IngestResult:
    """Write valid rows and rejected lines as two partitions of ``out``, and their numbers to ``<out>_counts``."""
    obs = Observation("ingest")
    routed = parsed.select(
        *columns, F.when(~F.coalesce("valid", F.lit(False)), F.col("line")).alias("line"),
        F.when(F.col("valid"), "parsed").otherwise("quarantine").alias("route"),
    ).observe(obs, F.count_if(F.col("route") == "parsed").alias("parsed"),
              F.count_if(F.col("route") == "quarantine").alias("quarantined"))
    routed.write.partitionBy("route").parquet(out)
    kept, rejected = (int(obs.get.get(name, 0)) for name in ("parsed", "quarantined"))
    (parsed.sparkSession.range(1).select(F.lit(kept).cast("long").alias("parsed_lines"),
                                         F.lit(rejected).cast("long").alias("quarantined_lines"))
     .write.parquet(f"{out}_counts"))
    return IngestResult(f"{out}/route=parsed", f"{out}/route=quarantine", f"{out}_counts", kept, rejected)


def ingest_visit_log(lines: DataFrame, out: str) -> IngestResult:
    return write_routed(logs.parse_visit_log(lines), logs.VISIT_COLUMNS, out)


def ingest_access_log(log: DataFrame, out: str) -> IngestResult:
    return write_routed(logs.parse_access_log(log), logs.ACCESS_COLUMNS, out)


def ingest_sensor_log(log: DataFrame, out: str) -> IngestResult:
    return write_routed(logs.parse_sensor_log(log), logs.SENSOR_COLUMNS, out)


def _read_parsed(spark: SparkSession, result: IngestResult, columns: list[str]) -> DataFrame:
    return spark.read.parquet(result.parsed_path).select(*columns)


def visit_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the visit log, write actions and quarantined lines, return the actions table."""
    result = ingest_visit_log(load(spark, data_dir, "visit_log"), job_dir(spark, "visit_log_ingest") + "/tables")
    return _read_parsed(spark, result, logs.VISIT_COLUMNS)


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access log, write requests and quarantined lines, return the requests table."""
    result = ingest_access_log(load(spark, data_dir, "access_log"), job_dir(spark, "access_log_ingest") + "/tables")
    return _read_parsed(spark, result, logs.ACCESS_COLUMNS)


def sensor_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sensor log, write readings and quarantined lines, return the readings table."""
    result = ingest_sensor_log(load(spark, data_dir, "sensor_log"), job_dir(spark, "sensor_log_ingest") + "/tables")
    return _read_parsed(spark, result, logs.SENSOR_COLUMNS)


def line_quality(parsed: DataFrame, name: str) -> DataFrame:
    """One row that counts a parser's accepted, rejected, blank and repeated lines."""
    texts = parsed.groupBy("line", "valid").agg(F.count(F.lit(1)).alias("n"))
    blank = ~F.col("valid") & (F.trim("line") == "")
    counts = {"line_count": F.lit(True), "parsed_count": F.col("valid"), "rejected_count": ~F.col("valid"),
              "blank_count": blank}
    repeats = F.sum(F.when(F.col("valid"), F.col("n") - 1))
    return texts.agg(*[F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(k) for k, c in counts.items()],
                     F.coalesce(repeats, F.lit(0)).alias("repeat_count")).select(F.lit(name).alias("log_name"), "*")


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, rejected, blank and repeated lines of each raw log."""
    parsers = {"visit_log": logs.parse_visit_log, "access_log": logs.parse_access_log,
               "sensor_log": logs.parse_sensor_log}
    visits, requests, readings = (line_quality(parse(load(spark, data_dir, name)), name)
                                  for name, parse in parsers.items())
    return visits.unionByName(requests).unionByName(readings)


# --- Expected results as DuckDB SQL, for the parsed tables -----------------

VISIT_ACTIONS_SQL = r"""
WITH raw AS (
  SELECT line, string_split(line, '_') AS f FROM visit_log
), typed AS (
  SELECT line, f,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS page_id,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS click_cat,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS click_prod,
    CASE WHEN regexp_full_match(f[13], '-?[0-9]+') THEN TRY_CAST(f[13] AS BIGINT) END AS city_id,
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS action_date,
    CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[5] || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS action_time,
    [CASE WHEN x = 'null' THEN NULL
          ELSE list_transform(string_split(x, ','), lambda e: TRY_CAST(e AS BIGINT)) END
     FOR x IN [f[9], f[10], f[11], f[12]]] AS lists,
    [COALESCE(regexp_full_match(x, 'null|-?[0-9]+(,-?[0-9]+)*')
              AND (x = 'null' OR list_bool_and(list_transform(string_split(x, ','),
                                                lambda e: TRY_CAST(e AS BIGINT) IS NOT NULL))), false)
     FOR x IN [f[9], f[10], f[11], f[12]]] AS list_ok
  FROM raw
), checked AS (
  SELECT *,
    COALESCE(len(f) = 13 AND user_id IS NOT NULL AND page_id IS NOT NULL
      AND click_cat IS NOT NULL AND click_prod IS NOT NULL AND city_id IS NOT NULL
      AND action_date IS NOT NULL AND action_time IS NOT NULL
      AND list_ok[1] AND list_ok[2] AND list_ok[3] AND list_ok[4]
      AND (f[6] <> 'null' OR click_cat <> -1 OR f[9] <> 'null' OR f[11] <> 'null'), false) AS valid
  FROM typed
)
SELECT action_date, user_id, f[3] AS session_id, page_id, action_time,
  CASE WHEN f[6] <> 'null' THEN f[6] END AS search_keyword,
  CASE WHEN click_cat <> -1 THEN click_cat END AS click_category_id,
  CASE WHEN click_prod <> -1 THEN click_prod END AS click_product_id,
  lists[1] AS order_category_ids, lists[2] AS order_product_ids,
  lists[3] AS pay_category_ids, lists[4] AS pay_product_ids,
  city_id,
  CASE WHEN f[6] <> 'null' THEN 'search' WHEN click_cat <> -1 THEN 'click'
       WHEN f[9] <> 'null' THEN 'order' ELSE 'pay' END AS action_type
FROM checked WHERE valid
"""

ACCESS_REQUESTS_SQL = r"""
WITH raw AS (
  SELECT line, recv_ts, string_split(line, ' ') AS f FROM access_log
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[4] || ' +0000', '%d/%m/%Y:%H:%M:%S %z') END AS ts
  FROM raw
)
SELECT f[1] AS ip,
  CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS user_id,
  ts, f[6] AS method, f[7] AS url,
  CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS status,
  CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS bytes,
  recv_ts
FROM typed
WHERE len(f) >= 7 AND length(f[1]) > 0 AND ts IS NOT NULL
"""

SENSOR_READINGS_SQL = r"""
WITH raw AS (
  SELECT line, recv_ts, string_split(line, ',') AS p FROM sensor_log
), typed AS (
  SELECT line, recv_ts,
    trim(p[1]) AS c_id,
    CASE WHEN regexp_full_match(trim(p[2]), '-?[0-9]+') THEN TRY_CAST(trim(p[2]) AS BIGINT) END AS c_ts,
    CASE WHEN regexp_full_match(trim(p[3]), '-?[0-9]+') THEN TRY_CAST(trim(p[3]) AS INTEGER) END AS c_vc,
    len(p) AS n,
    CASE WHEN COALESCE(json_valid(line), false) THEN line END AS j
  FROM raw
), forms AS (
  SELECT *,
    COALESCE(n = 3 AND length(c_id) > 0 AND c_ts IS NOT NULL AND c_vc IS NOT NULL, false) AS csv_ok,
    json_type(j) AS j_type,
    json_type(j, '$.id') AS id_type,
    json_type(j, '$.ts') AS ts_type,
    json_type(j, '$.vc') AS vc_type
  FROM typed
), checked AS (
  SELECT *,
    COALESCE(j_type = 'OBJECT' AND id_type = 'VARCHAR' AND ts_type IN ('BIGINT', 'UBIGINT')
             AND vc_type IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) IS NOT NULL
             AND TRY_CAST(json_extract_string(j, '$.vc') AS INTEGER) IS NOT NULL, false) AS json_ok
  FROM forms
)
SELECT
  CASE WHEN csv_ok THEN c_id ELSE json_extract_string(j, '$.id') END AS id,
  CASE WHEN csv_ok THEN c_ts ELSE TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts,
  to_timestamp(CASE WHEN csv_ok THEN c_ts ELSE TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END) AS event_time,
  CASE WHEN csv_ok THEN c_vc ELSE TRY_CAST(json_extract_string(j, '$.vc') AS INTEGER) END AS vc,
  recv_ts
FROM checked WHERE csv_ok OR json_ok
"""

VISIT_LOG_INGEST_SQL = VISIT_ACTIONS_SQL
ACCESS_LOG_INGEST_SQL = ACCESS_REQUESTS_SQL
SENSOR_LOG_INGEST_SQL = SENSOR_READINGS_SQL

_LINE_QUALITY = """
SELECT '{log}' AS log_name, count(*) AS line_count, (SELECT count(*) FROM ({parsed})) AS parsed_count,
       count(*) - (SELECT count(*) FROM ({parsed})) AS rejected_count,
       count(*) FILTER (WHERE trim(line, ' ') = '') AS blank_count,
       (SELECT count(*) - count(DISTINCT line) FROM ({parsed})) AS repeat_count
FROM {log}
"""

LOG_QUALITY_REPORT_SQL = " UNION ALL ".join(_LINE_QUALITY.format(log=log, parsed=parsed) for log, parsed in {
    "visit_log": VISIT_ACTIONS_SQL.replace("SELECT action_date,", "SELECT line, action_date,"),
    "access_log": ACCESS_REQUESTS_SQL.replace("SELECT f[1] AS ip", "SELECT line, f[1] AS ip"),
    "sensor_log": SENSOR_READINGS_SQL.replace("SELECT\n  CASE WHEN csv_ok THEN c_id",
                                              "SELECT line,\n  CASE WHEN csv_ok THEN c_id"),
}.items())
