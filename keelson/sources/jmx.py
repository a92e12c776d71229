"""Management-bean (JMX) readings to metric points, by rules.

A bean name is ``domain:key=value,...``; property order does not matter.  A rule
matches a reading when the domains are equal, the property key sets are equal, and
each property value equals the rule's or the rule has ``*`` there.

Readings and rules are joined on (domain, sorted property keys), an equi-join, and the
value test is a ``forall`` over the keys; no pair of reading and rule is formed unless
their keys line up.  The rules table is small and Spark broadcasts it by its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _domain(mbean: Column) -> Column:
    return F.substring_index(mbean, ":", 1)


def _props_text(mbean: Column) -> Column:
    return F.regexp_extract(mbean, r"^[^:]*:(.*)$", 1)


def _props(mbean: Column) -> Column:
    return F.str_to_map(_props_text(mbean), F.lit(","), F.lit("="))


def _wildcard_keys(pattern: Column) -> Column:
    """Property keys of a rule whose value is ``*``, in the order of the pattern."""
    pairs = F.split(_props_text(pattern), ",")
    return F.transform(F.filter(pairs, lambda p: F.substring_index(p, "=", -1) == "*"),
                       lambda p: F.substring_index(p, "=", 1))


def readings_to_points(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """One point per (reading, matching rule, kept attribute).

    Attributes named in the rule's ``paths`` are kept (all when empty) if their value
    parses as a finite number.  The field is the attribute name, or the rule's
    ``field_name`` with ``$n`` replaced by the n-th ``*`` value, followed by ``_`` and the
    attribute name.  Tags are ``jolokia_agent_url`` plus the properties in ``tag_keys``.
    """
    r = (readings.withColumn("__props", _props(F.col("mbean")))
         .withColumn("__domain", _domain(F.col("mbean")))
         .withColumn("__keys", F.array_sort(F.map_keys("__props"))))
    ru = (rules.select(F.col("name").alias("__rule"), F.col("mbean").alias("__pattern"), "tag_keys", "paths", "field_name")
          .withColumn("__rprops", _props(F.col("__pattern")))
          .withColumn("__domain", _domain(F.col("__pattern")))
          .withColumn("__keys", F.array_sort(F.map_keys("__rprops")))
          .withColumn("__wild", _wildcard_keys(F.col("__pattern"))))
    j = r.join(ru, ["__domain", "__keys"])
    j = j.filter(F.forall("__keys", lambda k: (F.try_element_at("__rprops", k) == F.lit("*"))
                          | (F.try_element_at("__rprops", k) == F.try_element_at("__props", k))))
    kept = F.map_filter("attributes", lambda k, v: (F.size("paths") == 0) | F.array_contains("paths", k))
    exploded = j.select("*", F.explode(kept).alias("__attr", "__raw"))
    num = F.col("__raw").try_cast("double")
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    pts = exploded.filter(finite)
    wild_vals = F.transform("__wild", lambda k: F.try_element_at("__props", k))
    subst = F.aggregate(F.reverse(F.sequence(F.lit(1), F.greatest(F.size("__wild"), F.lit(1)))),
                        F.col("field_name"),
                        lambda acc, i: F.when(i <= F.size("__wild"),
                                              F.replace(acc, F.concat(F.lit("$"), i.cast("string")),
                                                        F.coalesce(F.try_element_at(wild_vals, i), F.lit(""))))
                        .otherwise(acc))
    field = F.when(F.col("field_name").isNull(), F.col("__attr")).otherwise(F.concat(subst, F.lit("_"), F.col("__attr")))
    tags = F.map_concat(F.create_map(F.lit("jolokia_agent_url"), F.col("agent_url")),
                        F.map_filter("__props", lambda k, v: F.array_contains("tag_keys", k)))
    return pts.select(F.col("__rule").alias("measurement"), tags.alias("tags"), field.alias("field"),
                      num.alias("value"), "ts")
