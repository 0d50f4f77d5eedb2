"""Mix documents to target shares of several properties at once.

Documents fall into cells by source, language and topic.  Iterative
proportional fitting scales the cells' tokens until the shares of every
source, every language and every topic are the wanted ones.  A token budget
turns the factors into rates: documents of cells with a rate below 1 are drawn
with that probability, those of other cells all stay and count as often as the
rate says.  All of it is joins and sums over the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaslake.llm.identity import identity
from gaslake.session import new_work_path


def layout_topic(text: Column) -> Column:
    """A coarse topic by what a text holds: tables, contact details, licence lines or plain prose."""
    text = F.coalesce(text, F.lit(""))
    return (
        F.when(F.contains(text, F.lit(" | ")), "table")
        .when(F.contains(text, F.lit("@")) | F.contains(text, F.lit("http")), "contact")
        .when(F.contains(text, F.lit("icense")) | F.contains(text, F.lit("opyright")), "licence")
        .otherwise("prose")
    )


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null and blank texts."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def tempered_shares(cells: DataFrame, by: str, power: float) -> DataFrame:
    """Target shares (``by``, share) in proportion to a power of today's token shares.

    Powers below 1 move tokens from the largest values to the smaller ones.
    """
    sums = cells.groupBy(by).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("weight"))
    total = sums.agg(F.sum("weight")).first()[0] or 1.0
    return sums.select(by, (F.col("weight") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, rounds: int = 30) -> DataFrame:
    """Add ``factor`` to cells with ``tokens`` so that scaled tokens meet the target shares.

    ``targets`` maps each property to a table of its values and shares.  A
    round fits one property after the other; rounds end when every share is
    within ``tolerance`` of its target, or after ``rounds`` if the targets
    contradict each other; ``largest_miss`` tells how far off they are.  Null is a value like any other.  A value without
    a target gets no tokens.
    """
    spark = cells.sparkSession
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = cells.withColumn("factor", F.lit(1.0))
    for _ in range(rounds):
        worst = F.lit(0.0)
        for i, (by, target) in enumerate(targets.items()):
            now = fitted.groupBy(by).agg(F.sum(F.col("tokens") * F.col("factor")).alias("now"))
            goal = target.select(F.col(by).alias("_value"), "share")
            change = now.join(goal, now[by].eqNullSafe(goal["_value"]), "left").select(
                F.col(by).alias("_value"),
                F.coalesce(F.try_divide(F.col("share") * float(total), "now"), F.lit(0.0)).alias("_change"),
                F.abs(F.col("now") / max(float(total), 1.0) - F.coalesce("share", F.lit(0.0))).alias(f"_off{i}"))
            fitted = fitted.join(change, fitted[by].eqNullSafe(change["_value"])).withColumn(
                "factor", F.col("factor") * F.col("_change")).drop("_value", "_change")
            worst = F.greatest(worst, F.col(f"_off{i}"))
        path = new_work_path(spark, "mix-cells")
        fitted.select(*cells.columns, "factor", worst.alias("_off")).write.parquet(path)
        written = spark.read.parquet(path)
        fitted = written.drop("_off")
        if (written.agg(F.max("_off")).first()[0] or 0.0) <= tolerance:
            break
    return fitted


def largest_miss(fitted: DataFrame, targets: dict[str, DataFrame]) -> tuple[str, float]:
    """The property whose scaled tokens are furthest from a target share, and by how much.

    A value that has a target but no tokens misses all of its share.
    """
    total = fitted.agg(F.sum(F.col("tokens") * F.col("factor"))).first()[0] or 1.0
    misses = []
    for by, target in targets.items():
        now = fitted.groupBy(by).agg((F.sum(F.col("tokens") * F.col("factor")) / total).alias("now"))
        goal = target.select(F.col(by).alias("_value"), "share")
        off = F.max(F.abs(F.coalesce("now", F.lit(0.0)) - F.coalesce("share", F.lit(0.0))))
        misses.append((now.join(goal, now[by].eqNullSafe(goal["_value"]), "full").agg(off).first()[0] or 0.0, by))
    worst, by = max(misses)
    return by, worst


def mix(
    docs: DataFrame, power: float = 0.9, seed: int = 11, budget: int | None = None,
    targets: dict[str, DataFrame] | None = None, topic: Column | None = None, tolerance: float = 0.01,
) -> DataFrame:
    """Decide for every document whether it stays in the mix, and how often it counts there.

    Adds topic, tokens, probability, sampled and weight to the columns of
    ``docs`` (doc_id, text, source and lang among them; columns of these five
    names are replaced).  ``topic`` says what a document is about, by default
    ``layout_topic`` of its text.

    ``targets`` gives the wanted shares of tokens: a table (property, share)
    for any of "source", "lang" and "topic".  Properties without a table are
    free, and values without a share get no tokens.  If the mix cannot come
    within ``tolerance`` of every share, because targets contradict each other
    or a value has no tokens, a ValueError says so.  Without ``targets``, the
    shares of all three are tempered by ``power``, as far as they agree.

    The mix has about ``budget`` tokens, by default as many as
    ``docs``, when each document counts ``weight`` times: 0 if it is not
    sampled, and more than 1 where a cell has too few tokens for its share.
    Decisions depend on doc_id, text and ``seed`` alone, so repeated rows share
    their fate and documents without an id are drawn one by one.  Null sources
    and languages are values of their own.  An empty table gives an empty
    result.
    """
    made = ["topic", "tokens", "probability", "sampled", "weight"]
    marked = docs.withColumn("topic", layout_topic(F.col("text")) if topic is None else topic).drop(*made[1:]).withColumn(
        "tokens", word_count(F.col("text")))
    by = ["source", "lang", "topic"]
    path = new_work_path(docs.sparkSession, "mix-cells")
    marked.groupBy(*by).agg(F.sum("tokens").alias("tokens")).write.parquet(path)
    cells = docs.sparkSession.read.parquet(path)
    fitted = rake(cells, targets or {name: tempered_shares(cells, name, power) for name in by})
    if targets and not cells.isEmpty():
        name, miss = largest_miss(fitted, targets)
        if miss > tolerance:
            raise ValueError(f"the shares of {name} cannot be met: one is off by {miss:.3f}")
    sums = fitted.agg(F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("factor")).alias("scaled")).first()
    scale = (sums["tokens"] if budget is None else budget) / (sums["scaled"] or 1.0) if sums["tokens"] else 1.0
    # Cells without any words cost nothing and stay.
    rate = F.when(F.col("tokens") > 0, F.col("factor") * scale).otherwise(1.0)
    chances = fitted.select(*[F.col(name).alias(f"_{name}") for name in by],
                            F.least(rate, F.lit(1.0)).alias("probability"), F.greatest(rate, F.lit(1.0)).alias("_times"))
    same = [marked[name].eqNullSafe(chances[f"_{name}"]) for name in by]
    draw = F.pmod(F.xxhash64(identity(), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return marked.join(chances, same).drop(*[f"_{name}" for name in by]).withColumn(
        "sampled", draw < F.col("probability")).withColumn(
        "weight", F.when(F.col("sampled"), F.col("_times")).otherwise(0.0)).drop("_times")
