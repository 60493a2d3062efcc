"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plain formats find most of them. These are the seeds of a bootstrapped search for others, such as
phone numbers without a country code or addresses written with "(at)": each seed induces lexical
patterns, namely the words before it and the shape of its digits. A pattern's confidence is the share
of trusted values among all that it occurs with, and a value's is that of its best pattern. Both are
worked out in turn, so what one pattern finds speaks for the next. Values of patterns above ``ACCEPT`` are
personal data too.

All steps are DataFrame and SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.llm.tables import cut_lineage
from kibble.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Formats of the seeds by kind. Each gives up no character it has taken, so long runs cost no repeated search.
SEEDS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
#: Looser formats that may hold further values: addresses, dotted numbers with brackets, and digits in groups.
OTHERS = (
    r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?)[a-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[a-z0-9-]++)*+",
    r"(?<![0-9.])[0-9]{1,3}(?:[(\[]?\.[)\]]?[0-9]{1,3}){3}(?![0-9])",
    r"(?<![0-9A-Za-z.+-])\+?\(?[0-9]{1,4}\)?(?:[\x20./-]?\(?[0-9]{2,4}\)?){1,5}(?![0-9A-Za-z])",
)
#: Characters before a value that its patterns are taken from.
CONTEXT = 48
#: Rounds of scoring, values that a pattern must outweigh, and the confidence it needs.
ROUNDS, PRIOR, ACCEPT = 3, 5, 0.9


def _matches(text: str, found: str, source: int, pattern: str) -> Column:
    """Matches as structs: the text between a match and the one before gives its place later."""
    pieces = F.arrays_zip(F.split(text, F.lit(pattern), -1).alias("piece"), F.col(found).alias("value"))

    def describe(x: Column, at: Column) -> Column:
        piece = x["piece"]
        fields = F.char_length(piece).cast("long").alias("gap"), F.right(piece, F.lit(CONTEXT)).alias("before")
        return F.struct(F.lit(source).alias("source"), at.alias("at"), *fields, x["value"].alias("value"))

    return F.when(F.size(found) > 0, F.filter(F.transform(pieces, describe), lambda x: x["value"].isNotNull()))


def _luhn(digits: Column) -> Column:
    """Whether the check digit of up to 20 digits is right."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = reduce(Column.__add__, [F.substring(doubled if i % 2 else padded, i, 1).try_cast("int") for i in range(1, 21)])
    return total % 10 == 0


def _kind(source: Column, value: Column) -> Column:
    """Number of the kind that ``value`` can be, judged by its digits; NULL where it fails the kind's rules."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    low = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    address = F.regexp_replace(value, r"[^0-9.]", "").rlike(rf"^{low}(?:\.{low}){{3}}$")
    card = size.between(12, 19) & _luhn(digits)
    return (
        F.when(source.isin(0, 4), 0)
        .when(source.isin(1, 5), F.when(address, 1))
        .when(source == 2, F.when(card, 2))
        .when(source == 3, F.when(size.between(9, 15), 3))
        .when(size.between(7, 15) & (value.rlike(r"[+(]") | (size < 12)), 3)
        .when(card, 2)
    )


def _values(rows: DataFrame) -> DataFrame:
    """Every value that passes its kind's rules: ``row``, ``seed``, ``kind``, ``start``, ``end``, ``before``, ``value``.

    Of the others only those that overlap no seed.
    """
    each = rows.select("row", F.inline("found"))
    in_order = Window.partitionBy("row", "source").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    size = F.char_length("value").cast("long")
    each = each.withColumn("end", F.sum(F.col("gap") + size).over(in_order)).withColumn("start", F.col("end") - size)
    each = each.withColumns({"kind": _kind(F.col("source"), F.col("value")), "seed": F.col("source") < len(SEEDS)}).where("kind is not null")
    earlier = Window.partitionBy("row").orderBy("start", F.col("seed").desc()).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.col("start").desc(), "seed").rowsBetween(Window.unboundedPreceding, 0)
    each = each.withColumn("last_end", F.max(F.when(F.col("seed"), F.col("end"))).over(earlier))
    each = each.withColumn("next_start", F.min(F.when(F.col("seed"), F.col("start"))).over(later))
    apart = (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", "end") >= F.col("end"))
    return each.where(F.col("seed") | apart).select("row", "seed", "kind", "start", "end", "before", "value")


def _with_patterns(values: DataFrame) -> DataFrame:
    """A row for each pattern of each value: its shape, the word before it, and the two words before it."""
    before = F.lower("before")
    shape = F.when(F.col("kind") < 2, F.regexp_replace("value", "[A-Za-z0-9_%+-]+", "9")).otherwise(F.regexp_replace("value", "[0-9]", "9"))
    words = [F.regexp_extract(before, rf"((?:^|\s)\S+){{{n}}}\s*$", 0) for n in (1, 2)]
    named = [F.concat(F.lit(f"{name}:"), F.trim(text)) for name, text in zip(("shape", "word", "words"), (shape, *words))]
    patterns = F.filter(F.array(*named), lambda p: ~p.endswith(":") | p.startswith("word"))
    return values.withColumn("pattern", F.explode(patterns)).where("pattern not in ('word:', 'words:')")


def _confident_patterns(values: DataFrame) -> DataFrame:
    """``pattern`` and ``kind`` of those that find personal data reliably.

    Confidence is counted over distinct values, so copies of a document add nothing. Only patterns that
    also occur with an untrusted value are scored, as others find nothing new.
    """
    edges = _with_patterns(values).select("pattern", "kind", F.xxhash64("kind", "value").alias("value"), "seed")
    edges = cut_lineage(edges.groupBy("pattern", "kind", "value").agg(F.max("seed").alias("seed")))
    open_edges = edges.where("not seed").select("pattern", "kind", "value")
    counted = edges.groupBy("pattern", "kind").agg(F.count("*").alias("n"), F.count_if("seed").alias("seeds"))
    totals = counted.groupBy("pattern").agg(F.sum("n").alias("all_values"), F.sum(F.col("n") - F.col("seeds")).alias("open")).where("open > 0")
    patterns = cut_lineage(counted.join(totals, "pattern").select("pattern", "kind", "seeds", "all_values"))
    scored = patterns.withColumn("score", F.col("seeds") / (F.col("all_values") + PRIOR))
    for _ in range(ROUNDS - 1):
        best = open_edges.join(scored, ["pattern", "kind"]).groupBy("value").agg(F.max("score").alias("trust"))
        found = open_edges.join(best, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("found"))
        trusted = F.col("seeds") + F.coalesce("found", F.lit(0.0))
        scored = cut_lineage(patterns.join(found, ["pattern", "kind"], "left").withColumn("score", trusted / (F.col("all_values") + PRIOR)).drop("found"))
    return scored.where(F.col("score") >= ACCEPT).select("pattern", "kind")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of personal data in order of ``start``, then kind.

    A span has ``start`` and ``end`` in characters (end exclusive), its ``kind`` as a number in ``KINDS``, and
    ``seed``, whether a plain format found it. NULL is read as the empty text, which has no spans.
    Extra columns are ignored, repeated rows are each searched, and an empty table gives an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    formats = list(enumerate(SEEDS + OTHERS))
    rows = rows.select("*", *[F.regexp_extract_all("body", F.lit(p), 0).alias(f"found{i}") for i, p in formats])
    lists = [F.coalesce(_matches("body", f"found{i}", i, p), F.array()) for i, p in formats]
    rows = cut_lineage(rows.select("row", "id", F.concat(*lists).alias("found")))
    values = cut_lineage(_values(rows))
    new = _with_patterns(values.where("not seed")).join(_confident_patterns(values), ["pattern", "kind"], "left_semi")
    new = new.select("row", "start", "kind", "end", "seed").distinct()
    spans = values.where("seed").select("row", "start", "kind", "end", "seed").union(new)
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "seed"))).alias("spans"))
    return rows.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", F.array()).alias("spans"))


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, base, "documents"))
    seeds = F.filter("spans", lambda span: span["seed"])

    def counted(kind: int, name: str) -> Column:
        return F.size(F.filter(seeds, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{name}")

    def listed(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(kinds, span["kind"]), span["start"], span["end"])), ",")

    counts = [counted(kind, name) for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(seeds), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
