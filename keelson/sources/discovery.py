"""Field discovery over JSON logs: every nested path, its coverage and its JSON types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from keelson.functions import json as J
from keelson.functions.plan import computed_once
from keelson.session import work_dir
from keelson.sources.stores import kept


def json_type(v: Column) -> Column:
    """JSON type of a VARIANT: string, integer, number, boolean, object or array; null for JSON null.

    A VARIANT holds whole numbers as integers up to 64 bits and as decimals beyond.  It does not tell
    1.0 from a decimal 1, so a decimal without fraction counts as an integer only from 19 digits on;
    a whole number of more than 38 digits counts as a number.
    """
    t = J.variant_type(v)
    digits = F.regexp_extract(t, r"^DECIMAL\((\d+),0\)$", 1).try_cast("int")
    return (F.when(t == "VOID", F.lit(None)).when(t == "STRING", "string").when(t == "BOOLEAN", "boolean")
            .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .when((t == "BIGINT") | (digits >= 19), "integer").otherwise("number"))


def discover_fields(df: DataFrame, group: str, text: str) -> DataFrame:
    """Per (group, path): records containing the path, those where it is not null, and
    the sorted JSON types of its non-null values.

    Paths are dot-joined object keys at every level of nesting.  Values that are not JSON objects
    count for nothing, nor do objects with a repeated key.  One pass over the log counts one level
    of nesting; passes end with the level that holds no further object.  Only the counts are stored.
    """
    spark = df.sparkSession
    out = work_dir(spark, "fields")
    level = computed_once(df.select(F.col(group).alias("grp"), F.lit(None).cast("string").alias("path"),
                                    J.parse(F.col(text)).alias("v")))
    level = level.filter(J.is_object(F.col("v")))
    counts = []
    while True:
        fields = level.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
            "grp", F.concat_ws(".", "path", "key").alias("path"), F.col("value").alias("v"), json_type(F.col("value")).alias("type"))
        fields = computed_once(fields)
        counts.append(kept(fields.groupBy("grp", "path", "type").agg(F.count(F.lit(1)).alias("n")), f"{out}/level={len(counts)}"))
        if counts[-1].filter("type = 'object'").isEmpty():
            break
        level = fields.filter("type = 'object'").drop("type")
    return (reduce(DataFrame.unionByName, counts).groupBy("grp", "path")
            .agg(F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("type").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
                 F.array_sort(F.collect_set("type")).alias("types"))
            .withColumnRenamed("grp", group))
