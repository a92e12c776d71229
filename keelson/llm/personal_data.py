"""Personal data and secrets in texts, by labelers that vote on candidate spans.

Patterns propose spans.  Three labelers judge each: one by its exact shape, one by lists of
known beginnings and of dummy values, one by the words before it.  Each may also abstain.
Expectation-maximisation estimates from their agreement alone how reliable each one is, and so
how likely each combination of votes means personal data.  With these probabilities as labels a
naive Bayes classifier over the look of a span decides.  Spans of the four strict kinds are
always kept; the classifier decides on the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from keelson.llm.storage import stored

#: Strict kinds in their order.  Repetitions are possessive and matches start where a run of
#: their characters starts, so long runs take linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Kinds that only the classifier can confirm.
LOOSE = {
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+",
    "local_phone": r"(?<![0-9.+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = [*STRICT, *LOOSE]
SHAPES = r"^(?:AKIA[A-Z0-9]{16}|[0-9a-f]{16,64}|\(?[2-9][0-9]{2}\)?[ .-][2-9].*|(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})$"
KNOWN = r"^(?:AKIA|ASIA|ghp|gho|glpat|xox|AIza)"
DUMMIES = r"(?:0123456|1234567|(.)\1{7}|(?i:example|placeholder|xxxx))"
BEFORE = r"(?i)(?:token|password|passwd|pwd|secret|key|credential|auth|phone|tel|call|mobile|fax|ssn|social security|contact)\W{0,5}$"
NOT_BEFORE = r"(?i)(?:commit|sha1?|sha256|md5|checksum|hash|version|build|isbn|issn|doi|order|invoice|part|model|page)\W{0,5}$"
VOTES = ["shape", "list", "context"]
CONTEXT = 32


def _suspicious() -> Column:
    """Whether a text has any character that every pattern needs."""
    return F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))


def _candidates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``value`` and the text ``before`` of all matches."""
    def matches(kind: str, pattern: str) -> Column:
        gaps = F.transform(F.split("text", pattern, -1), lambda x: F.struct(
            F.length(x).alias("length"), F.right(x, F.lit(CONTEXT)).alias("before")))
        return F.struct(F.lit(kind).alias("kind"), F.arrays_zip(
            gaps.alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value")).alias("found"))

    every = F.array(*[matches(k, p) for k, p in (STRICT | LOOSE).items()])
    rows = (documents.select("doc_id", "text").filter(_suspicious())
            .withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"])
            .select("doc_id", "text_hash", F.explode(every).alias("m"))
            .filter(F.size("m.found") > 1)
            .select("doc_id", "text_hash", "m.kind", F.posexplode("m.found").alias("at", "x")))
    # A match ends where all gaps and matches up to it end.
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("at")
    return (rows.withColumn("end", F.sum(F.col("x.gap.length") + F.coalesce(F.length("x.value"), F.lit(0))).over(so_far))
            .filter("x.value is not null")
            .select("doc_id", "text_hash", "kind", (F.col("end") - F.length("x.value")).alias("start"), "end",
                    "x.value", "x.gap.before"))


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a strict kind is one; true for the others."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda x: F.ltrim(x, F.lit("0")))
    small = F.forall(parts, lambda x: (F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255")))
    return (F.when(kind == "ip", small)
            .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True))


def _votes(spans: DataFrame) -> DataFrame:
    """Adds a column per labeler: 1 personal, 0 not, null abstains."""
    value, before, strict = F.col("value"), F.col("before"), F.col("kind").isin(*STRICT)
    return (spans
            .withColumn("shape", F.when(strict | value.rlike(SHAPES), 1).otherwise(0))
            .withColumn("list", F.when(value.rlike(DUMMIES), 0).when(value.rlike(KNOWN), 1))
            .withColumn("context", F.when(before.rlike(NOT_BEFORE), 0).when(before.rlike(BEFORE), 1)))


def reliabilities(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> dict[tuple, float]:
    """Probability that each combination of votes means personal data, by expectation-maximisation.

    ``patterns`` has each combination with its number of spans.  Starts from labelers that are
    right four times in five, which also is what they keep where there is little to learn from.
    """
    n = len(patterns[0][0]) if patterns else 0
    share, right = 0.5, [[0.8, 0.8] for _ in range(n)]
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes, _count in patterns:
            odds = math.log(share / (1 - share))
            for v, (no, yes) in zip(votes, right):
                if v is not None:
                    odds += math.log(yes / (1 - no)) if v else math.log((1 - yes) / no)
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        share = (1 + sum(c * belief[v] for v, c in patterns)) / (2 + sum(c for _, c in patterns))
        for i in range(n):
            for truth in (0, 1):
                weight = [(c * (belief[v] if truth else 1 - belief[v]), v[i] == truth)
                          for v, c in patterns if v[i] is not None]
                right[i][truth] = (8 + sum(w for w, ok in weight if ok)) / (10 + sum(w for w, _ in weight))
    return belief


def _looks() -> dict[str, Column]:
    """What the classifier sees of a span; each has a few values."""
    value = F.col("value")
    digits = F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)
    return {"kind": F.col("kind"), "length": F.least(F.length(value) / 8, F.lit(8)).cast("int").cast("string"),
            "digits": (digits * 4).cast("int").cast("string"),
            "letters": F.when(value.rlike("[A-Z]") & value.rlike("[a-z]"), "mixed").when(value.rlike("[g-zG-Z]"), "any")
            .otherwise("hex"),
            "after": F.when(F.col("before").rlike(r"[=:]\s?[\"']?$"), "value").when(F.col("before").rlike(r"\w$"), "word")
            .otherwise("other"),
            "cue": F.when(F.col("before").rlike(BEFORE), "yes").when(F.col("before").rlike(NOT_BEFORE), "no").otherwise("none")}


def _classifier(voted: DataFrame) -> Column:
    """Log-odds of a span by naive Bayes, trained on the labelers' combined belief."""
    counts = voted.groupBy(*VOTES).count().collect()  # at most 27 combinations
    belief = reliabilities([(tuple(x[v] for v in VOTES), x["count"]) for x in counts])
    looks = _looks()
    if not belief:
        return F.lit(-1.0)
    p = F.coalesce(*[F.when(F.concat_ws(",", *[F.coalesce(F.col(v).cast("string"), F.lit("-")) for v in VOTES]) == ",".join(
        "-" if v is None else str(v) for v in votes), F.lit(x)) for votes, x in belief.items()])
    rows = (voted.withColumn("p", p)
            .select("p", F.explode(F.array(*[F.struct(F.lit(k).alias("look"), v.alias("is")) for k, v in looks.items()])).alias("x"))
            .groupBy("x.look", "x.is").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    yes, no = (sum(x[c] for x in rows if x["look"] == "kind") for c in ("yes", "no"))
    odds = F.lit(math.log((yes + 1) / (no + 1)))
    for name, column in looks.items():
        own = [x for x in rows if x["look"] == name]
        weights = [F.when(column == x["is"], math.log((x["yes"] + 1) / (yes + len(own)) / (x["no"] + 1) * (no + len(own))))
                   for x in own]
        odds = odds + F.coalesce(*weights, F.lit(0.0))
    return odds


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` of every text with personal data, each text once.

    ``text_hash`` is xxhash64 of the text.  ``spans`` has structs of ``start`` and ``end`` (characters from
    0, end exclusive), ``rank`` (place of the kind in KINDS), ``kind`` and ``strict``, in order.  Matches of a
    strict kind do not overlap each other; the classifier's spans overlap no strict one.  Null and empty
    texts have none.
    """
    found = stored(_candidates(documents).filter(_valid(F.col("kind"), F.col("value"))), "candidates")
    voted = _votes(found)
    strict = F.col("kind").isin(*STRICT)
    text = Window.partitionBy("doc_id", "text_hash")
    kept = (found.withColumn("strict", strict).filter(strict | (_classifier(voted) > 0))
            .withColumn("left", F.max(F.when(F.col("strict"), F.col("end"))).over(text.orderBy("start", F.desc("strict"))))
            .withColumn("right", F.min(F.when(F.col("strict"), F.col("start"))).over(text.orderBy(F.desc("end"), F.desc("strict"))))
            .filter(F.col("strict") | ((F.coalesce("left", F.lit(0)) <= F.col("start"))
                                       & (F.coalesce("right", F.col("end")) >= F.col("end")))))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return kept.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(
        F.struct("start", rank.alias("rank"), "end", "kind", "strict"))).alias("spans"))


def with_personal_data(documents: DataFrame, column: str = "spans") -> DataFrame:
    """``documents`` with the spans of each row's text in ``column``, an empty array where there are none."""
    found = find_personal_data(documents).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__found"))
    kind = found.schema["__found"].dataType
    # Most texts have nothing to look up and need not be shuffled.
    some = documents.filter(_suspicious())
    some = some.join(found, some["doc_id"].eqNullSafe(found["__id"]) & (F.xxhash64(some["text"]) == found["__hash"]), "left")
    some = some.withColumn(column, F.coalesce("__found", F.array().cast(kind))).drop("__id", "__hash", "__found")
    return some.unionByName(documents.filter(~_suspicious()).withColumn(column, F.array().cast(kind)))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping ones by the first's."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(spans, state, lambda s, x: F.when(x["start"] < s["at"], F.struct(
        F.greatest(s["at"], x["end"]).alias("at"), s["parts"].alias("parts"))).otherwise(F.struct(
            x["end"].alias("at"), F.concat(s["parts"], F.array(
                F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")),
                F.concat(F.lit("<"), x["kind"], F.lit(">")))).alias("parts"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(
        F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
