"""The hotel schema's constraints, run as validation jobs over whole tables.

A CHECK fails only when it is false, so NULL passes every rule except NOT
NULL.  Each job returns its violations; ``validate_all_tables`` runs every
rule and writes one violation report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions import text
from roomledger.operators.validate import (Failure, any_true, explode_failures,
                                           failed_rule_names, missing_parents,
                                           rows_differ_by_key)
from roomledger.sources import schemas as S
from roomledger.sources.tables import Tables


def row_key(table: str) -> Column:
    """The row's key as decimal text; a pair is joined by '|'; NULL stays NULL."""
    cols = [F.col(c).cast("string") for c in S.ROW_KEY[table]]
    if len(cols) == 1:
        return cols[0]
    return F.concat(cols[0], F.lit("|"), cols[1])


def _lit(v: str) -> Column:
    return F.lit(v)


# --- row rules, as (rule, column, failing condition, reported value) ------------------

def not_null_rules(table: str) -> list[tuple[str, str, Column, Column]]:
    return [("not_null", c, F.col(c).isNull(), F.lit(None).cast("string"))
            for c in S.required_columns(table)]


def phone_rules(table: str) -> list[tuple[str, str, Column, Column]]:
    c = S.PHONES.get(table)
    return [] if c is None else [("phone", c, ~text.phone_ok(c), F.col(c))]


def passport_rules(table: str) -> list[tuple[str, str, Column, Column]]:
    if table != "guests":
        return []
    return [("passport_digits", "passport_series", ~text.digits_ok("passport_series", 4),
             F.col("passport_series").cast("string")),
            ("passport_digits", "passport_number", ~text.digits_ok("passport_number", 6),
             F.col("passport_number").cast("string"))]


def enum_rules(table: str) -> list[tuple[str, str, Column, Column]]:
    return [("enum", c, ~text.folded_in(c, allowed), F.col(c))
            for c, allowed in S.ENUMS.get(table, {}).items()]


def positive_rules(table: str) -> list[tuple[str, str, Column, Column]]:
    return [("positive", c, F.col(c) <= 0, F.col(c).cast("decimal(18,2)").cast("string"))
            for c in S.POSITIVE.get(table, [])]


def contact_rules(table: str) -> list[tuple[str, str, Column, Column]]:
    if table != "reservations":
        return []
    return [("contact", "contact_info", ~text.contact_ok("contact_info"), F.col("contact_info"))]


def length_rules(table: str) -> list[tuple[str, str, Column, Column]]:
    return [("max_length", c, text.too_long(c, n), text.utf16_length(c).cast("string"))
            for c, n in S.MAX_LENGTHS.get(table, {}).items()]


ROW_RULES = [not_null_rules, phone_rules, passport_rules, enum_rules, positive_rules,
             contact_rules, length_rules]


def _row_failures(df: DataFrame, table: str, rules, fields) -> DataFrame:
    """Explode ``rules`` of one table into rows of ``fields(rule, column, value)``."""
    return explode_failures(df, [Failure(cond, fields(rule, column, value))
                                 for rule, column, cond, value in rules])


# --- single-rule jobs ----------------------------------------------------------------

def check_not_null(t: Tables) -> DataFrame:
    parts = []
    for table in S.HOTEL_TABLES:
        rules = not_null_rules(table)
        parts.append(_row_failures(
            t[table], table, rules,
            lambda r, c, v, table=table: {"table_name": _lit(table), "column_name": _lit(c),
                                          "row_key": row_key(table)}))
    return _union(parts)


def _all_key_counts(t: Tables) -> DataFrame:
    """Rows per key value for every single-column key, in one aggregation.

    The key columns of all tables are stacked (long keys and text keys in
    separate typed columns) and counted together: one shuffle instead of one
    per table, with map-side partial counts.
    """
    parts = []
    for table, key in S.PRIMARY_KEYS.items():
        is_text = isinstance(S.SCHEMAS[table][key].dataType, type(S.S))
        parts.append(t[table].select(
            _lit(table).alias("table_name"),
            (F.lit(None).cast("bigint") if is_text else F.col(key)).alias("long_key"),
            (F.col(key) if is_text else F.lit(None).cast("string")).alias("text_key")))
    keys = _union(parts)
    return (keys.groupBy("table_name", "long_key", "text_key")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("row_key", F.coalesce(F.col("long_key").cast("string"), "text_key"))
            .where((F.col("row_count") > 1) | F.col("row_key").isNull()))


def check_primary_keys(t: Tables) -> DataFrame:
    return _all_key_counts(t).select("table_name", "row_key", "row_count")


def check_card_service_pairs(t: Tables) -> DataFrame:
    return (t.card_services.groupBy("registration_card_id", "service_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_foreign_keys(t: Tables) -> DataFrame:
    parts = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        missing = missing_parents(t[child], col, t[parent], pcol,
                                  ignore_case=(col == "employee_id"), many=parent in S.GROWING_PARENTS)
        parts.append(missing.select(_lit(child).alias("table_name"), _lit(col).alias("column_name"),
                                    row_key(child).alias("row_key"),
                                    F.col(col).cast("string").alias("missing_value")))
    return _union(parts)


def unused_service_rows(t: Tables) -> DataFrame:
    """Services no stay has taken (plain key absence)."""
    return t.services.join(t.card_services.select("service_id").distinct(), "service_id", "left_anti")


def check_delete_restrict(t: Tables) -> DataFrame:
    history = (t.price_history.where(F.col("service_id").isNotNull())
               .groupBy("service_id").agg(F.count(F.lit(1)).alias("history_rows")))
    return unused_service_rows(t).select("service_id").join(history, "service_id")


def check_phones(t: Tables) -> DataFrame:
    parts = []
    for table, c in S.PHONES.items():
        parts.append(t[table].where(~text.phone_ok(c))
                     .select(_lit(table).alias("table_name"), row_key(table).alias("row_key"),
                             F.col(c).alias("phone")))
    return _union(parts)


def check_passport_digits(t: Tables) -> DataFrame:
    return _row_failures(
        t.guests, "guests", passport_rules("guests"),
        lambda r, c, v: {"guest_id": F.col("guest_id"), "column_name": _lit(c),
                         "value": F.col(c)})


def check_enums(t: Tables) -> DataFrame:
    parts = []
    for table in S.ENUMS:
        parts.append(_row_failures(
            t[table], table, enum_rules(table),
            lambda r, c, v, table=table: {"table_name": _lit(table), "column_name": _lit(c),
                                          "row_key": row_key(table), "value": F.col(c)}))
    return _union(parts)


def check_positive(t: Tables) -> DataFrame:
    parts = []
    for table in S.POSITIVE:
        key = {"room_types": "room_type_id", "rooms": "room_id"}.get(table, "service_id")
        parts.append(_row_failures(
            t[table], table, positive_rules(table),
            lambda r, c, v, table=table, key=key: {
                "table_name": _lit(table), "column_name": _lit(c),
                "row_key": F.col(key).cast("string"),
                "value": F.col(c).cast("decimal(18,2)")}))
    return _union(parts)


def check_contact_info(t: Tables) -> DataFrame:
    return (t.reservations.where(~text.contact_ok("contact_info"))
            .select("reservation_id", "contact_info"))


def check_max_lengths(t: Tables) -> DataFrame:
    parts = []
    for table in S.MAX_LENGTHS:
        key = S.PRIMARY_KEYS[table]
        parts.append(_row_failures(
            t[table], table, length_rules(table),
            lambda r, c, v, table=table, key=key: {
                "table_name": _lit(table), "column_name": _lit(c),
                "row_key": F.col(key).cast("string"), "length": text.utf16_length(c)}))
    return _union(parts)


# --- all rules ---------------------------------------------------------------------

REPORT_COLUMNS = ["table_name", "rule", "column_name", "row_key", "value", "rows"]


def violation_report(t: Tables) -> DataFrame:
    """Every violation of every rule, one record per failing (row, rule, column).

    Row rules of a table are evaluated together in one pass over it.  Key
    records carry ``rows`` = the rows beyond the first (all rows for NULL keys).
    """
    parts = []
    for table in S.HOTEL_TABLES:
        rules = [r for make in ROW_RULES for r in make(table)]
        parts.append(_row_failures(
            t[table], table, rules,
            lambda r, c, v, table=table: {
                "table_name": _lit(table), "rule": _lit(r), "column_name": _lit(c),
                "row_key": row_key(table), "value": v, "rows": F.lit(1).cast("bigint")}))
    key_columns = F.create_map(*[x for table, key in S.PRIMARY_KEYS.items()
                                 for x in (F.lit(table), F.lit(key))])
    parts.append(_all_key_counts(t).select(
        "table_name", _lit("primary_key").alias("rule"),
        key_columns[F.col("table_name")].alias("column_name"), "row_key",
        F.lit(None).cast("string").alias("value"),
        F.when(F.col("row_key").isNull(), F.col("row_count"))
        .otherwise(F.col("row_count") - 1).alias("rows")))
    pairs = check_card_service_pairs(t)
    parts.append(pairs.select(
        _lit("card_services").alias("table_name"), _lit("composite_key").alias("rule"),
        _lit("registration_card_id|service_id").alias("column_name"),
        F.concat(F.col("registration_card_id").cast("string"), F.lit("|"),
                 F.col("service_id").cast("string")).alias("row_key"),
        F.lit(None).cast("string").alias("value"), (F.col("row_count") - 1).alias("rows")))
    fks = check_foreign_keys(t)
    parts.append(fks.select("table_name", _lit("foreign_key").alias("rule"), "column_name",
                            "row_key", F.col("missing_value").alias("value"),
                            F.lit(1).cast("bigint").alias("rows")))
    return _union(parts)


def count_violations(report: DataFrame) -> DataFrame:
    return (report.groupBy("table_name", "rule")
            .agg(F.sum("rows").cast("bigint").alias("violations"))
            .where(F.col("violations") > 0))


def validate_all_tables(t: Tables, report_path: str | None = None) -> DataFrame:
    """Violation counts per (table, rule); the full report is written first when a path is given."""
    report = violation_report(t)
    if report_path is not None:
        # The report is a union of many small branches; rebalance lets AQE size its files.
        report.hint("rebalance").write.mode("errorifexists").parquet(report_path)
        report = t.spark.read.parquet(report_path)
    return count_violations(report)


# --- guest register -----------------------------------------------------------------

def guest_rules() -> dict[str, Column]:
    """Guest row rules by name (duplicate ids are a key rule, handled apart)."""
    lengths = S.MAX_LENGTHS["guests"]
    return {
        "not_null": any_true([F.col(c).isNull() for c in S.required_columns("guests")]),
        "phone": ~text.phone_ok("phone"),
        "passport_series": ~text.digits_ok("passport_series", 4),
        "passport_number": ~text.digits_ok("passport_number", 6),
        "max_length": any_true([text.too_long(c, n) for c, n in lengths.items()]),
    }


def guest_violation_report(t: Tables) -> DataFrame:
    """Per guest id, the sorted distinct names of the rules its rows break."""
    guests = t.guests
    rules = dict(guest_rules())
    rules["email"] = text.email_valid("email") == 0
    per_row = (guests.select("guest_id", F.explode(failed_rule_names(rules)).alias("rule"))
               .distinct())
    dup = rows_differ_by_key(guests, "guest_id").select(
        "guest_id", F.lit("duplicate_id").alias("rule"))
    return (per_row.unionByName(dup)
            .groupBy("guest_id")
            .agg(F.sort_array(F.collect_set("rule")).alias("failed_rules")))


def validate_emails(t: Tables) -> DataFrame:
    return t.guests.select("email", text.email_valid("email").alias("is_valid"))


def reservation_contact_kind(t: Tables) -> DataFrame:
    return t.reservations.select("reservation_id",
                                 text.contact_kind("contact_info").alias("contact_kind"))


def duplicate_passports(t: Tables) -> DataFrame:
    """Passports held by two or more guest ids (distinct ids counted exactly)."""
    ids = (t.guests.where(F.col("passport_series").isNotNull()
                          & F.col("passport_number").isNotNull())
           .select("passport_series", "passport_number", "guest_id").distinct())
    return (ids.groupBy("passport_series", "passport_number")
            .agg(F.count("guest_id").alias("guests"))
            .where(F.col("guests") >= 2))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- DuckDB statements of the same results (independent checks in the tests) --------

def _sql_key(table: str) -> str:
    cols = [f"CAST({c} AS VARCHAR)" for c in S.ROW_KEY[table]]
    return cols[0] if len(cols) == 1 else f"({cols[0]} || '|' || {cols[1]})"


def _sql_fold(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


def _sql_utf16(c: str) -> str:
    return (f"(length(rtrim({c}, ' ')) + "
            f"length(regexp_replace(rtrim({c}, ' '), '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))")


def _sql_in(c: str, values) -> str:
    keys = ", ".join("'" + v.lower().rstrip(" ") + "'" for v in values)
    return f"{_sql_fold(c)} IN ({keys})"


_SQL_SHAPE = "regexp_matches({c}, '(?s)[A-Za-z0-9]@.*[A-Za-z0-9]\\..*[A-Za-z0-9]')"


def _sql_phone_bad(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT (starts_with({c}, '89') AND length(rtrim({c}, ' ')) = 11))"


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_key(t)} AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t in S.HOTEL_TABLES for c in S.required_columns(t))

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, count(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in S.PRIMARY_KEYS.items())

CHECK_CARD_SERVICE_PAIRS_SQL = """
SELECT registration_card_id, service_id, count(*) AS row_count
FROM card_services GROUP BY registration_card_id, service_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ch}' AS table_name, '{c}' AS column_name, {_sql_key(ch)} AS row_key, "
    f"CAST(c.{c} AS VARCHAR) AS missing_value FROM {ch} c WHERE c.{c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} p WHERE "
    + (f"lower(p.{pc}) = lower(c.{c}))" if c == "employee_id" else f"p.{pc} = c.{c})")
    for ch, c, p, pc in S.FOREIGN_KEYS)

CHECK_DELETE_RESTRICT_SQL = """
SELECT s.service_id, count(*) AS history_rows
FROM services s JOIN price_history h ON h.service_id = s.service_id
WHERE NOT EXISTS (SELECT 1 FROM card_services cs WHERE cs.service_id = s.service_id)
GROUP BY s.service_id
"""

CHECK_PHONES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({S.ROW_KEY[t][0]} AS VARCHAR) AS row_key, {c} AS phone "
    f"FROM {t} WHERE {_sql_phone_bad(c)}" for t, c in S.PHONES.items())

CHECK_PASSPORT_DIGITS_SQL = """
SELECT guest_id, 'passport_series' AS column_name, passport_series AS value FROM guests
WHERE passport_series IS NOT NULL AND length(CAST(passport_series AS VARCHAR)) <> 4
UNION ALL
SELECT guest_id, 'passport_number', passport_number FROM guests
WHERE passport_number IS NOT NULL AND length(CAST(passport_number AS VARCHAR)) <> 6
"""

CHECK_ENUMS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_key(t)} AS row_key, {c} AS value "
    f"FROM {t} WHERE {c} IS NOT NULL AND NOT ({_sql_in(c, vals)})"
    for t, cols in S.ENUMS.items() for c, vals in cols.items())

CHECK_POSITIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST({ {'room_types': 'room_type_id', 'rooms': 'room_id'}.get(t, 'service_id') } AS VARCHAR)"
    f" AS row_key, CAST({c} AS DECIMAL(18,2)) AS value FROM {t} WHERE {c} <= 0"
    for t, cols in S.POSITIVE.items() for c in cols)

CHECK_CONTACT_INFO_SQL = f"""
SELECT reservation_id, contact_info FROM reservations
WHERE contact_info IS NOT NULL AND NOT starts_with(contact_info, '89')
  AND NOT {_SQL_SHAPE.format(c='contact_info')}
"""

CHECK_MAX_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({S.PRIMARY_KEYS[t]} AS VARCHAR) "
    f"AS row_key, CAST({_sql_utf16(c)} AS INTEGER) AS length FROM {t} WHERE {_sql_utf16(c)} > {n}"
    for t, cols in S.MAX_LENGTHS.items() for c, n in cols.items())

VALIDATE_EMAILS_SQL = f"""
SELECT email, CASE WHEN {_SQL_SHAPE.format(c='email')} AND NOT regexp_matches(email, '["<>]')
                   THEN 1 ELSE 0 END AS is_valid
FROM guests
"""

RESERVATION_CONTACT_KIND_SQL = f"""
SELECT reservation_id,
       CASE WHEN starts_with(contact_info, '89') THEN 'phone'
            WHEN {_SQL_SHAPE.format(c='contact_info')} THEN 'email'
            ELSE 'invalid' END AS contact_kind
FROM reservations
"""

DUPLICATE_PASSPORTS_SQL = """
SELECT passport_series, passport_number, count(DISTINCT guest_id) AS guests
FROM guests WHERE passport_series IS NOT NULL AND passport_number IS NOT NULL
GROUP BY passport_series, passport_number HAVING count(DISTINCT guest_id) >= 2
"""

_GUEST_LEN_BAD = " OR ".join(f"{_sql_utf16(c)} > {n}" for c, n in S.MAX_LENGTHS["guests"].items())

GUEST_VIOLATION_REPORT_SQL = f"""
WITH flagged AS (
  SELECT guest_id, 'not_null' AS rule FROM guests
    WHERE {" OR ".join(f"{c} IS NULL" for c in S.required_columns("guests"))}
  UNION ALL SELECT guest_id, 'phone' FROM guests WHERE {_sql_phone_bad('phone')}
  UNION ALL SELECT guest_id, 'passport_series' FROM guests
    WHERE length(CAST(passport_series AS VARCHAR)) <> 4
  UNION ALL SELECT guest_id, 'passport_number' FROM guests
    WHERE length(CAST(passport_number AS VARCHAR)) <> 6
  UNION ALL SELECT guest_id, 'max_length' FROM guests WHERE {_GUEST_LEN_BAD}
  UNION ALL SELECT guest_id, 'email' FROM guests
    WHERE NOT coalesce({_SQL_SHAPE.format(c='email')} AND NOT regexp_matches(email, '["<>]'), false)
  UNION ALL SELECT guest_id, 'duplicate_id' FROM (SELECT DISTINCT * FROM guests)
    GROUP BY guest_id HAVING count(*) > 1)
SELECT guest_id, list_sort(list(DISTINCT rule)) AS failed_rules FROM flagged GROUP BY guest_id
"""

_SQL_ROW_RULES = {
    "not_null": lambda t: [(c, f"{c} IS NULL") for c in S.required_columns(t)],
    "phone": lambda t: [(c, _sql_phone_bad(c))] if (c := S.PHONES.get(t)) else [],
    "passport_digits": lambda t: [
        ("passport_series", "length(CAST(passport_series AS VARCHAR)) <> 4"),
        ("passport_number", "length(CAST(passport_number AS VARCHAR)) <> 6")]
    if t == "guests" else [],
    "enum": lambda t: [(c, f"NOT ({_sql_in(c, v)})") for c, v in S.ENUMS.get(t, {}).items()],
    "positive": lambda t: [(c, f"{c} <= 0") for c in S.POSITIVE.get(t, [])],
    "contact": lambda t: [("contact_info", "NOT starts_with(contact_info, '89') AND NOT "
                           + _SQL_SHAPE.format(c="contact_info"))] if t == "reservations" else [],
    "max_length": lambda t: [(c, f"{_sql_utf16(c)} > {n}")
                             for c, n in S.MAX_LENGTHS.get(t, {}).items()],
}

VALIDATE_ALL_TABLES_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{rule}' AS rule, count(*) AS n FROM {t} WHERE coalesce({cond}, false)"
     for t in S.HOTEL_TABLES for rule, make in _SQL_ROW_RULES.items() for _, cond in make(t)]
    + [f"SELECT '{t}', 'primary_key', sum(CASE WHEN {k} IS NULL THEN c ELSE c - 1 END) FROM "
       f"(SELECT {k}, count(*) AS c FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL)"
       for t, k in S.PRIMARY_KEYS.items()]
    + ["SELECT 'card_services', 'composite_key', sum(row_count - 1) FROM ("
       + CHECK_CARD_SERVICE_PAIRS_SQL + ")"]
    + ["SELECT table_name, 'foreign_key', count(*) FROM (" + CHECK_FOREIGN_KEYS_SQL
       + ") GROUP BY table_name"]
) + """)
SELECT table_name, rule, CAST(sum(n) AS BIGINT) AS violations FROM v
GROUP BY table_name, rule HAVING sum(n) > 0
"""
