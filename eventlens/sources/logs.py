"""Parsers for the raw text logs.

Each ``parse_*`` function keeps every input row and adds the typed fields plus
a boolean ``valid``; the ``*_requests``/``*_actions``/``*_readings`` functions
keep the valid rows and ``quarantine`` keeps the rejected lines. Parsing is made of built-in column expressions only, so it
runs inside whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import full_match, strict_int, strict_long
from eventlens.functions.time import timestamp_or_null, utc_timestamp

VISIT_COLUMNS = [
    "action_date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id", "action_type",
]

ACCESS_COLUMNS = ["ip", "user_id", "ts", "method", "url", "status", "bytes", "recv_ts"]
SENSOR_COLUMNS = ["id", "ts", "event_time", "vc", "recv_ts"]


def _id_list(text: Column) -> Column:
    """``null`` or comma-separated integers as an array of bigint (null for ``null``)."""
    return F.when(text != "null", F.transform(F.split(text, ",", -1), lambda x: x.try_cast("bigint")))


def _list_ok(text: Column) -> Column:
    """Whether each id is an integer in range; ids are checked one by one, so a list may have any length."""
    return (text == "null") | F.forall(F.split(text, ",", -1), lambda x: strict_long(x).isNotNull())


def parse_visit_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Visit actions: 13 fields joined by ``_``.

    Sentinels become nulls (``null`` text, ``-1`` click ids), id lists become
    arrays in written order, and ``action_type`` is the first set group of
    search, click, order and pay.
    """
    f = F.split(F.col(line), "_", -1)
    g = [F.get(f, i) for i in range(13)]
    user_id, page_id = strict_long(g[1]), strict_long(g[3])
    click_cat, click_prod, city_id = strict_long(g[6]), strict_long(g[7]), strict_long(g[12])
    action_date = F.when(full_match(g[0], r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                         utc_timestamp(g[0], "yyyy-MM-dd"))
    action_time = F.when(full_match(g[4], r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
                         utc_timestamp(g[4], "yyyy-MM-dd HH:mm:ss"))
    is_search, is_click = g[5] != "null", click_cat != -1
    is_order, is_pay = g[8] != "null", g[10] != "null"
    valid = (
        (F.size(f) == 13) & user_id.isNotNull() & page_id.isNotNull() & click_cat.isNotNull()
        & click_prod.isNotNull() & city_id.isNotNull() & action_date.isNotNull()
        & action_time.isNotNull() & _list_ok(g[8]) & _list_ok(g[9]) & _list_ok(g[10])
        & _list_ok(g[11]) & (is_search | is_click | is_order | is_pay)
    )
    return lines.select(
        F.col(line),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.date_from_unix_date(F.floor(F.unix_seconds(action_date) / 86400).cast("int")).alias("action_date"),
        user_id.alias("user_id"),
        g[2].alias("session_id"),
        page_id.alias("page_id"),
        action_time.alias("action_time"),
        F.when(is_search, g[5]).alias("search_keyword"),
        F.when(click_cat != -1, click_cat).alias("click_category_id"),
        F.when(click_prod != -1, click_prod).alias("click_product_id"),
        _id_list(g[8]).alias("order_category_ids"),
        _id_list(g[9]).alias("order_product_ids"),
        _id_list(g[10]).alias("pay_category_ids"),
        _id_list(g[11]).alias("pay_product_ids"),
        city_id.alias("city_id"),
        F.when(is_search, "search").when(is_click, "click").when(is_order, "order")
        .when(is_pay, "pay").alias("action_type"),
    )


def visit_actions(lines: DataFrame) -> DataFrame:
    """Valid visit actions with the typed columns only."""
    return parse_visit_log(lines).where("valid").select(*VISIT_COLUMNS)


def parse_access_log(log: DataFrame, line: str = "line") -> DataFrame:
    """Web server lines ``ip user - dd/MM/yyyy:HH:mm:ss +0000 method url status bytes``.

    Fields are separated by single spaces, so repeated blanks give empty
    fields. A line needs at least 7 fields, an address and a parsable time.
    """
    f = F.split(F.col(line), " ", -1)
    g = [F.get(f, i) for i in range(9)]
    ts = F.when(full_match(g[3], r"[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"),
                utc_timestamp(g[3], "dd/MM/yyyy:HH:mm:ss"))
    valid = (F.size(f) >= 7) & (F.length(g[0]) > 0) & ts.isNotNull()
    return log.select(
        F.col(line),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        g[0].alias("ip"),
        strict_long(g[1]).alias("user_id"),
        ts.alias("ts"),
        g[5].alias("method"),
        g[6].alias("url"),
        strict_int(g[7]).alias("status"),
        strict_long(g[8]).alias("bytes"),
        F.col("recv_ts"),
    )


def access_requests(log: DataFrame) -> DataFrame:
    """Valid access-log requests with the typed columns only."""
    return parse_access_log(log).where("valid").select(*ACCESS_COLUMNS)


def parse_sensor_log(log: DataFrame, line: str = "line") -> DataFrame:
    """Water-level readings written as ``id,ts,vc`` or as a JSON object.

    ``event_time`` is null for a ``ts`` beyond the range of timestamps.
    The CSV form needs exactly three fields; blanks around a field are
    removed. The JSON form needs a string ``id`` and integer ``ts`` and ``vc``
    members; other members are ignored.
    """
    parts = F.split(F.col(line), ",", -1)
    c_id, c_ts, c_vc = (F.trim(F.get(parts, i)) for i in range(3))
    csv_ts, csv_vc = strict_long(c_ts), strict_int(c_vc)
    csv_ok = (F.size(parts) == 3) & (F.length(c_id) > 0) & csv_ts.isNotNull() & csv_vc.isNotNull()

    # Only lines that look like an object pay for JSON parsing.
    doc = F.when(F.startswith(F.ltrim(F.col(line)), F.lit("{")), F.try_parse_json(F.col(line)))

    def member_type(name: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(doc, f"$.{name}", "variant"))

    j_id = F.try_variant_get(doc, "$.id", "string")
    j_ts = F.try_variant_get(doc, "$.ts", "bigint")
    j_vc = F.try_variant_get(doc, "$.vc", "int")
    json_ok = (
        F.startswith(F.schema_of_variant(doc), F.lit("OBJECT"))
        & (member_type("id") == "STRING")
        & member_type("ts").isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        & member_type("vc").isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        & j_ts.isNotNull() & j_vc.isNotNull()
    )
    csv_ok = F.coalesce(csv_ok, F.lit(False))
    json_ok = F.coalesce(json_ok, F.lit(False))
    ts = F.when(csv_ok, csv_ts).when(json_ok, j_ts)
    return log.select(
        F.col(line),
        (csv_ok | json_ok).alias("valid"),
        F.when(csv_ok, c_id).when(json_ok, j_id).alias("id"),
        ts.alias("ts"),
        timestamp_or_null(ts).alias("event_time"),
        F.when(csv_ok, csv_vc).when(json_ok, j_vc).alias("vc"),
        F.col("recv_ts"),
    )


def sensor_readings(log: DataFrame) -> DataFrame:
    """Valid sensor readings with the typed columns only."""
    return parse_sensor_log(log).where("valid").select(*SENSOR_COLUMNS)


def quarantine(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The rows a parser rejected, with their original text."""
    return parsed.where(~F.col("valid")).select("line", *(keep or []))
