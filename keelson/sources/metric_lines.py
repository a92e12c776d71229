"""Metric line protocol: log records of text lines to typed points, and back.

A line is ``measurement[,tag=value...] field=value[,field=value...] [time]``.  Sections
split at spaces that are neither backslash-escaped nor inside double quotes.  Parsing runs
in the JVM with built-in string functions and regular expressions (possessive
quantifiers keep them linear on long lines); tokens without escapes take plain string
functions, and no Python runs in the tasks.

Points are ``measurement, tags map<string,string>, field, v_double, v_long, v_string,
ts_ns, ts``.  Exactly one of the three values is set: a value ending in ``i`` is an
integer (all 64 bits kept), a double-quoted one is a string, others are doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from keelson.functions.plan import computed_once

# Section patterns: a run of unescaped non-space characters; fields may also hold quoted strings.
_HEAD = r"(?:[^ \\]++|\\.)++"
_FIELDS = r'(?:[^ "\\]++|\\.|"(?:[^"\\]++|\\.)*+")++'
LINE = rf"^({_HEAD}) ({_FIELDS})(?: (-?[0-9]+))?$"
_HEAD_TOKEN = r"((?:[^,\\]++|\\.)++)"
_FIELD_TOKEN = r'((?:[^,"\\]++|\\.|"(?:[^"\\]++|\\.)*+")++)'
_PAIR = r"^((?:[^=\\]++|\\.)++)=(.*)$"
_STRING = r'^"((?:[^"\\]++|\\.)*+)"$'
_INTEGER = r"^(-?[0-9]+)i$"
_DOUBLE = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

POINT_COLUMNS = ["measurement", "tags", "field", "v_double", "v_long", "v_string", "ts_ns", "ts"]


def _unescape_name(c: Column) -> Column:
    return F.when(c.contains("\\"), F.regexp_replace(c, r"\\([ ,=])", "$1")).otherwise(c)


def _escape_name(c: Column, chars: str) -> Column:
    return F.regexp_replace(c, f"([{chars}])", r"\\$1")


def _pair(token: Column, which: int) -> Column:
    return F.regexp_extract(token, _PAIR, which)


def parse_lines(df: DataFrame, text: str, record_ts: str | None = "timestamp") -> DataFrame:
    """One row per (line, field) of every parsable line.

    Adds ``measurement``, ``tag_entries`` (tags sorted by key, as an array of structs so
    they can be grouped on), ``field``, ``v_double``, ``v_long``, ``v_string`` and
    ``ts_ns``.  A line without a time takes ``record_ts`` in nanoseconds.  Blank and
    unparsable lines (a field that does not parse, a tag without ``=``, a repeated tag
    key) give nothing.
    """
    return one_per_field(whole_lines(df, text, record_ts))


def one_per_field(lines: DataFrame) -> DataFrame:
    """A row for each of the ``fields`` of a line."""
    return lines.select("*", F.explode("fields").alias("__f")).select("*", "__f.*").drop("fields", "__f")


def whole_lines(df: DataFrame, text: str, record_ts: str | None = "timestamp") -> DataFrame:
    """As :func:`parse_lines`, with one row per line and its typed values in the array ``fields``."""
    line = F.regexp_replace(F.col(text), r"^\s+|\s+$", "")
    base = df.withColumn("__line", line).filter(F.col("__line").rlike(LINE))
    base = computed_once(base.withColumn("__head", F.regexp_extract("__line", LINE, 1))
                         .withColumn("__fields_text", F.regexp_extract("__line", LINE, 2))
                         .withColumn("__time", F.regexp_extract("__line", LINE, 3)))
    head = F.col("__head")
    fields = F.col("__fields_text")
    tstr = F.col("__time")
    head_tokens = F.regexp_extract_all(head, F.lit(_HEAD_TOKEN), 1)
    tag_tokens = F.slice(head_tokens, 2, F.greatest(F.size(head_tokens) - 1, F.lit(0)))

    def split_pair(t: Column) -> Column:
        # Plain string functions split an unescaped key at its first "="; the escape-aware
        # pattern only runs for the rare tokens whose key holds a backslash.
        fast_key = F.substring_index(t, "=", 1)
        escaped = fast_key.contains("\\")
        key = F.when(escaped, _pair(t, 1)).otherwise(fast_key)
        raw = F.when(escaped, _pair(t, 2)).otherwise(F.substr(t, F.length(fast_key) + 2))
        ok = F.when(escaped, t.rlike(_PAIR)).otherwise(F.instr(t, "=") > 0)
        return F.struct(key.alias("k"), raw.alias("raw"), ok.alias("ok"))

    # Split every token once into key and raw value; the typed values are derived from
    # these parts in the next projection instead of re-running the pair pattern.
    split = computed_once(base.withColumn("measurement", _unescape_name(F.try_element_at(head_tokens, F.lit(1))))
                          .withColumn("__tparts", F.transform(tag_tokens, split_pair))
                          .withColumn("__fparts", F.transform(
                              F.regexp_extract_all(fields, F.lit(_FIELD_TOKEN), 1), split_pair)))

    def typed(p: Column) -> Column:
        raw = p["raw"]
        is_str = raw.startswith('"') & raw.rlike(_STRING)
        is_int = ~raw.startswith('"') & raw.endswith("i") & raw.rlike(_INTEGER)
        is_dbl = ~raw.startswith('"') & ~raw.endswith("i") & raw.rlike(_DOUBLE)
        inner = raw.substr(F.lit(2), F.length(raw) - 2)
        return F.struct(
            _unescape_name(p["k"]).alias("field"),
            F.when(is_dbl, raw.try_cast("double")).alias("v_double"),
            F.when(is_int, F.substring_index(raw, "i", 1).try_cast("bigint")).alias("v_long"),
            F.when(is_str, F.when(inner.contains("\\"), F.regexp_replace(inner, r'\\(["\\])', "$1"))
                   .otherwise(inner)).alias("v_string"),
            (p["ok"] & (p["k"] != "")).alias("ok"))

    parsed = (split.withColumn("__tags", F.transform("__tparts", lambda p: F.struct(
                  _unescape_name(p["k"]).alias("key"), _unescape_name(p["raw"]).alias("value"))))
              .withColumn("__tag_ok", F.forall("__tparts", lambda p: p["ok"] & (p["k"] != "")))
              .withColumn("__fields", F.transform("__fparts", typed))
              .withColumn("__fields_ok", F.forall("__fields", lambda f: f["ok"] & (
                  f["v_double"].isNotNull() | f["v_long"].isNotNull() | f["v_string"].isNotNull())))
              .drop("__tparts", "__fparts"))
    record_ns = (F.unix_micros(F.col(record_ts)) * F.lit(1000)) if record_ts else F.lit(None).cast("bigint")
    parsed = computed_once(parsed)
    good = parsed.filter(
        F.col("__tag_ok") & F.col("__fields_ok") & (F.size("__fields") > 0) & (F.col("measurement") != "")
        & (F.size(F.array_distinct(F.transform("__tags", lambda t: t["key"]))) == F.size("__tags")))
    good = good.withColumn("ts_ns", F.when(tstr != "", tstr.try_cast("bigint")).otherwise(record_ns))
    out = (good.withColumn("tag_entries", F.array_sort("__tags"))
           .withColumn("fields", F.transform("__fields", lambda f: f.dropFields("ok")))
           .filter(F.col("ts_ns").isNotNull()))
    return out.drop("__line", "__head", "__fields_text", "__time", "__tags", "__tag_ok", "__fields", "__fields_ok")


def points(log: DataFrame) -> DataFrame:
    """Typed points of a metric log, one per (measurement, tags, field, ts_ns).

    When several records carry the same point, the one with the latest
    (timestamp, partition, offset) wins; replayed copies collapse into one.
    """
    return points_of(latest_lines(log_points(log)))


def log_points(log: DataFrame) -> DataFrame:
    """The points of every record, those of one line together in ``fields``, with their UTC ``date`` and the record's position."""
    parsed = whole_lines(log.withColumn("__text", F.col("value").cast("string")), "__text", "timestamp")
    return parsed.select("measurement", F.to_date(_time()).alias("date"), "tag_entries", "fields", "ts_ns", "timestamp", "partition", "offset")


def latest_lines(found: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """The lines with one point left per (measurement, tags, field, ts_ns): that of the latest record, and of its last mention there.

    Lines are compared whole, so tags are moved and sorted once per line and not for every field.  ``near``
    names columns that follow from the time; lines that come partitioned by them, measurement and tags stay where they are.
    """
    same = Window.partitionBy("ts_ns", "measurement", "date", "tag_entries", *near)
    newer = same.orderBy(*[F.col(c).desc() for c in ("timestamp", "partition", "offset")]).rowsBetween(Window.unboundedPreceding, -1)
    names = F.transform("fields", lambda f: f["field"])
    once = F.filter("fields", lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size("fields")), f["field"]))
    lines = (found.withColumn("__newer", F.flatten(F.collect_set(names).over(newer)))
             .withColumn("fields", F.when(F.size(F.array_distinct(names)) == F.size("fields"), F.col("fields")).otherwise(once))
             .withColumn("fields", F.when(F.size("__newer") == 0, F.col("fields")).otherwise(
                 F.filter("fields", lambda f: ~F.array_contains("__newer", f["field"])))))
    return lines.filter(F.size("fields") > 0).select("measurement", "tag_entries", "fields", "ts_ns", "date", *near)


def points_of(lines: DataFrame) -> DataFrame:
    """The points of lines, one row each, with ``tags`` as a map and the time as ``ts``."""
    return one_per_field(lines.select("measurement", "tag_entries", F.map_from_entries("tag_entries").alias("tags"), "fields", "ts_ns",
                                      _time().alias("ts"), *[c for c in lines.columns if c not in ("measurement", "tag_entries", "fields", "ts_ns")]))


def _time() -> Column:
    return F.timestamp_micros(F.expr("ts_ns div 1000"))


def with_value(pts: DataFrame) -> DataFrame:
    """Adds ``value``: the double value, or the integer value as a double."""
    return pts.withColumn("value", F.coalesce(F.col("v_double"), F.col("v_long").cast("double")))


def _render_value(v_double: Column, v_long: Column, v_string: Column) -> Column:
    return (F.when(v_long.isNotNull(), F.concat(v_long.cast("string"), F.lit("i")))
            .when(v_string.isNotNull(), F.concat(F.lit('"'), F.regexp_replace(v_string, r'(["\\])', r"\\$1"), F.lit('"')))
            .otherwise(v_double.cast("string")))


def to_lines(pts: DataFrame) -> DataFrame:
    """Points back to line-protocol text: one line per measurement, tag set and time.

    Tags and fields are sorted by key; integers get ``i``; strings are quoted with ``"``
    and ``\\`` escaped; spaces, commas and equals signs in names and tags are escaped.
    Parsing the line with :func:`parse_lines` gives back exactly the group's points.  ``pts`` may also be
    lines that hold their points together in ``fields``: then tags are sorted once per line and not for every point.
    """
    tag_entries = F.col("tag_entries") if "tag_entries" in pts.columns else F.array_sort(F.map_entries("tags"))
    # The date follows from the time; with it, stored points are grouped where they are.
    date = [c for c in ("date",) if c in pts.columns]
    fields = F.col("fields") if "fields" in pts.columns else F.array(F.struct("field", "v_double", "v_long", "v_string"))
    rendered = pts.select("measurement", tag_entries.alias("tag_entries"), "ts_ns", *date, F.transform(fields, lambda f: F.struct(
        f["field"].alias("k"), _render_value(f["v_double"], f["v_long"], f["v_string"]).alias("v"))).alias("fvs"))
    grouped = rendered.groupBy("measurement", "tag_entries", "ts_ns", *date).agg(F.array_sort(F.flatten(F.collect_list("fvs"))).alias("fvs"))
    tag_text = F.array_join(F.transform("tag_entries", lambda t: F.concat(
        F.lit(","), _escape_name(t["key"], " ,="), F.lit("="), _escape_name(t["value"], " ,="))), "")
    field_text = F.array_join(F.transform("fvs", lambda f: F.concat(_escape_name(f["k"], " ,="), F.lit("="), f["v"])), ",")
    line = F.concat(_escape_name(F.col("measurement"), " ,"), tag_text, F.lit(" "), field_text, F.lit(" "),
                    F.col("ts_ns").cast("string"))
    return grouped.select("measurement", F.map_from_entries("tag_entries").alias("tags"), "ts_ns", line.alias("line"))


def json_to_points(df: DataFrame, text: str, measurement: str, tag_keys, ts: str,
                   name_suffix: str = "") -> DataFrame:
    """JSON rows to points: listed keys become tags, numeric values become fields.

    The measurement gets ``name_suffix``; keys are matched case-insensitively, since
    SQL engines write column names in upper case.  Non-numeric, non-tag keys are left
    out.  The time is ``ts``.
    """
    tags_lower = [k.lower() for k in tag_keys]
    m = F.from_json(F.col(text), "map<string,string>")
    tags = F.map_filter(m, lambda k, v: F.lower(k).isin(*tags_lower))
    fields = F.map_filter(m, lambda k, v: ~F.lower(k).isin(*tags_lower) & v.rlike(_DOUBLE))
    out = df.select(F.lit(measurement + name_suffix).alias("measurement"), tags.alias("tags"),
                    F.explode(fields).alias("field", "__raw"), F.col(ts).alias("ts"))
    integral = F.col("__raw").rlike(r"^-?[0-9]+$")
    return out.select("measurement", "tags", "field",
                      F.when(~integral, F.col("__raw").try_cast("double")).alias("v_double"),
                      F.when(integral, F.col("__raw").try_cast("bigint")).alias("v_long"),
                      F.lit(None).cast("string").alias("v_string"),
                      (F.unix_micros("ts") * 1000).alias("ts_ns"), "ts")
