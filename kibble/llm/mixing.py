"""Mixing sources to target weights as a minimum-cost flow.

Documents may belong to several sources. They are totalled by membership pattern, the distinct
set of sources they belong to; the flow then routes each pattern's words to its sources' quotas.
Taking a pattern's words once is cheap, taking them again costs more each time, so the flow
repeats text only where a quota can't be met otherwise. Only pattern totals reach the driver.
A pattern's documents are then chosen by a seeded hash: all are taken the whole number of times
that the flow asks for, and those below a cut in hash order once more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.llm.tables import cut_lineage, free_name
from kibble.sources.tables import read_table

MAX_REPEATS = 3
SEED = 42
#: Hash order (63 bits) is first cut into slices of this many bits, 4,096 in all; only the slice that holds the cut is sorted.
SLICE_BITS = 51


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def rising_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating."""
    return [1.0 + i % 3 for i in range(len(sources))]


def shared_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight; no target exceeds ``max_repeats`` times its size.

    What a source can't take is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = left / (sum(weights[i] for i in open_) or 1.0)
        full = [i for i in open_ if weights[i] * unit > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def route_words(patterns: Sequence[tuple[tuple[int, ...], int]], targets: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take from each pattern, given its sources and size, so that sources meet their targets.

    Minimum-cost flow by successive cheapest paths. A pattern's k-th pass over its documents
    costs k - 1 for each word, which keeps repetition as even as the targets allow. A path may take
    words back from one source's quota for another when a shared pattern can serve both.
    """
    taken = [0.0] * len(patterns)
    flow = [dict.fromkeys(sources, 0.0) for sources, _ in patterns]
    need = list(targets)
    members: list[list[int]] = [[] for _ in targets]
    for p, (sources, size) in enumerate(patterns):
        for s in sources if size else ():
            members[s].append(p)
    tiny = 1e-9 * (sum(targets) + 1)

    def room(p: int) -> tuple[int, float]:
        """Cost of the next word of a pattern, and how many have that cost."""
        size = patterns[p][1]
        level = int((taken[p] + tiny) // size)
        return level, (level + 1) * size - taken[p]

    for level in range(max_repeats):
        for s in range(len(targets)):
            while need[s] > tiny:
                # breadth first from the source in need, over patterns whose words it could take over
                came: dict[int, tuple[int, int] | None] = {s: None}
                queue, found = [s], None
                while queue and found is None:
                    at = queue.pop(0)
                    for p in members[at]:
                        if room(p)[0] <= level and room(p)[1] > tiny:
                            found = (at, p)
                            break
                        for other, words in flow[p].items():
                            if words > tiny and other not in came:
                                came[other] = (at, p)
                                queue.append(other)
                if found is None:
                    break
                at, p = found
                path, step = [], came[at]
                while step is not None:
                    path.append((at, *step))
                    at, step = step[0], came[step[0]]
                amount = min([need[s], room(p)[1], *(flow[q][giver] for giver, _, q in path)])
                taken[p] += amount
                flow[p][found[0]] += amount
                for giver, getter, q in path:
                    flow[q][giver] -= amount
                    flow[q][getter] += amount
                need[s] -= amount
    return taken


def _pick(id_col: str, seed: int) -> Column:
    """Place of a row in hash order, 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)


def _pattern(sources: Column) -> Column:
    """The distinct sources in order, NULL (a source of its own) last."""
    return F.sort_array(F.array_distinct(F.transform(sources, lambda s: F.struct(s.isNull().alias("none"), s.alias("name")))))


def plan_mix(
    docs: DataFrame,
    sources: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    weigh: Callable[[Sequence[str | None]], list[float]] = rising_weights,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document enters the mix.

    ``sources`` is an array of the sources a document belongs to. Returns the sized documents
    (``id``, ``size``, ``pattern``, ``pick``) and a table with one row for each pattern: its
    ``source_size`` and ``target`` (of its first source), the ``passes`` that all its documents
    take part in, and ``cut`` and ``extra``: documents whose ``pick`` is at most the cut, or equals
    the extra one, enter once more.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"), _pattern(sources).alias("pattern"), _pick(id_col, seed).alias("pick")
    )
    sized = cut_lineage(sized)
    totals = [(tuple((s.none, s.name) for s in r.pattern), r.size) for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()]
    names = sorted({s for pattern, _ in totals for s in pattern}, key=lambda s: (s[0], s[1] or ""))
    at = {s: i for i, s in enumerate(names)}
    totals.sort(key=lambda t: [at[s] for s in t[0]])
    size_of = [sum(size for pattern, size in totals if s in pattern) for s in names]
    weights, everything = weigh([name for _, name in names]), sum(size for _, size in totals)
    scale = everything / (sum(size_of) or 1)
    targets = [t * scale for t in shared_targets(size_of, weights, max_repeats)]
    taken = route_words([(tuple(at[s] for s in pattern), size) for pattern, size in totals], targets, max_repeats)

    rows = []
    for (pattern, size), words in zip(totals, taken):
        passes = min(int((words + 1e-6) // size), max_repeats) if size else 0
        first = at[pattern[0]] if pattern else None
        known = (0, 0.0) if first is None else (size_of[first], targets[first])
        rows.append(([{"none": n, "name": s} for n, s in pattern], *known, passes, max(0.0, words - passes * size)))
    kind = "pattern array<struct<none:boolean,name:string>>, source_size long, target double, passes int, rest double"
    quotas = spark.createDataFrame(rows, kind)

    part = F.shiftright("pick", SLICE_BITS)
    slices = sized.groupBy("pattern", part.alias("slice")).agg(F.sum("size").alias("size"))
    ahead = F.sum("size").over(Window.partitionBy("pattern").orderBy("slice")) - F.col("size")
    slices = slices.withColumn("ahead", ahead).join(quotas.select("pattern", "rest"), "pattern")
    edge = slices.where("ahead < rest and rest <= ahead + size").select("pattern", "slice", "ahead", "rest")
    inside = sized.withColumn("slice", part).join(edge, ["pattern", "slice"])
    so_far = F.sum("size").over(Window.partitionBy("pattern").orderBy("pick", "id").rowsBetween(Window.unboundedPreceding, 0))
    fits = inside.withColumn("so_far", F.col("ahead") + so_far).where("so_far <= rest")
    cuts = edge.join(fits.groupBy("pattern").agg(F.max("pick").alias("last"), F.max("so_far").alias("filled")), "pattern", "left")
    cut, filled = F.coalesce("last", F.shiftleft("slice", SLICE_BITS) - 1).alias("cut"), F.coalesce("filled", "ahead")
    # as local tables the size of plans is known, so that Spark doesn't deal documents by pattern to join a few rows
    cuts = spark.createDataFrame(cuts.select("pattern", cut, (F.col("rest") - filled).alias("gap")).toArrow())
    # one document beyond the cut, the one nearest in size, closes the gap that is left
    off = F.abs(F.col("size") - F.col("gap"))
    beyond = sized.join(cuts, "pattern").where((F.col("pick") > F.col("cut")) & (off < F.col("gap")))
    extra = beyond.groupBy("pattern").agg(F.min(F.struct(off.alias("off"), "pick"))["pick"].alias("extra"))
    plan = quotas.join(cuts, "pattern", "left").join(extra, "pattern", "left")
    none = F.lit(-1)
    plan = plan.select("pattern", "source_size", "target", "passes", F.coalesce("cut", none).alias("cut"), F.coalesce("extra", none).alias("extra"))
    return sized, spark.createDataFrame(plan.toArrow())


def _times(pick: str, passes: str, cut: str, extra: str) -> Column:
    return F.col(passes) + ((F.col(pick) <= F.col(cut)) | (F.col(pick) == F.col(extra))).cast("int")


def mix_decisions(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``source_size``, ``target`` and ``taken`` words, repeats counted.

    Options are those of :func:`plan_mix`. A NULL source is a source of its own, last in order;
    a NULL or empty text has size 0. Repeated rows are chosen alike. Extra columns are ignored.
    """
    sized, plan = plan_mix(docs, sources, id_col, text_col, **options)
    taken = (F.col("size") * _times("pick", "passes", "cut", "extra")).alias("taken")
    return sized.join(plan, "pattern").select(F.col("id").alias(id_col), "size", "source_size", "target", taken)


def mixed(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns unchanged."""
    _, plan = plan_mix(docs, sources, id_col, text_col, seed=seed, **options)
    own = {name: free_name(docs, name) for name in ("pattern", "pick", "passes", "cut", "extra", "times")}
    plan = plan.select(*[F.col(c).alias(own[c]) for c in ("pattern", "passes", "cut", "extra")])
    marked = docs.withColumn(own["pattern"], _pattern(sources)).withColumn(own["pick"], _pick(id_col, seed)).join(plan, own["pattern"])
    times = _times(own["pick"], own["passes"], own["cut"], own["extra"])
    return marked.withColumn(own["times"], F.explode(F.array_repeat(F.lit(True), times))).select(*docs.columns)


def source_mix_job(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document enter a mix of its source's weight."""
    return mix_decisions(read_table(spark, base, "documents"), F.array("source"))
