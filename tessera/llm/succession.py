"""Documents beside the next one by id, and how far fingerprints follow edits between them.

Everything here is column expressions, joins and windows over groups of neighbouring ids.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.fingerprints import fingerprint_texts, likeness

# Groups grow beyond this many, so the driver and each task hold as many ids of them at most.
MOST_GROUPS = 10_000
_PLACE = ["grp", "turn", "doc_id", "carried"]


def _group_of(doc_id: Column, limits: list[int]) -> Column:
    """Number of ``limits`` (ascending) up to the id, found in two steps of about their square root."""
    if not limits:
        return F.lit(0)
    step = math.isqrt(len(limits)) + 1

    def listed(values: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")

    def passed(values: Column) -> Column:
        return F.size(F.filter(values, lambda limit: limit <= doc_id))

    before = F.greatest(passed(listed(limits[::step])) - 1, F.lit(0)) * step
    return before + passed(F.slice(listed(limits), before + 1, F.lit(step)))


def with_next_text(docs: DataFrame, rows_per_group: int = 500) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the next document's by ascending id; the first follows the last.

    NULL texts count as empty. Ids must be unique, but may lie anywhere: groups of neighbouring
    ids are cut where equal numbers of rows lie between. Columns ``grp`` and ``turn`` order the
    rows. The first row of each group also appears, marked ``carried``, at the end of the group
    before it, so no order over all rows is needed.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = min(MOST_GROUPS, max(1, docs.count() // rows_per_group))
    shares = [i / groups for i in range(1, groups)]
    limits = docs.agg(F.percentile_approx("doc_id", shares, 10 * groups)).first()[0] if shares else []
    grp = _group_of(F.col("doc_id"), sorted(set(limits)))
    firsts = [tuple(r) for r in docs.groupBy(grp.alias("grp")).agg(F.min("doc_id").alias("first")).orderBy("grp").collect()]
    ends = [(first, firsts[i - 1][0], int(i == 0)) for i, (_, first) in enumerate(firsts)]
    carried = docs.sparkSession.createDataFrame(ends, "doc_id long, before int, around int")
    places = F.array(F.struct(grp.alias("grp"), F.lit(0).alias("turn"), F.lit(False).alias("carried")))
    extra = F.array(F.struct(F.col("before").alias("grp"), F.col("around").alias("turn"), F.lit(True).alias("carried")))
    spread = docs.join(F.broadcast(carried), "doc_id", "left").select(
        "doc_id", "text", F.inline(F.when(F.col("before").isNull(), places).otherwise(F.concat(places, extra)))
    )
    return spread.withColumn("next_text", F.lead("text").over(Window.partitionBy("grp").orderBy("turn", "doc_id", "carried")))


def follow_edits(rows: DataFrame, edited: Column) -> DataFrame:
    """Fingerprints of every text and its ``edited`` form, with their likeness and the next text's.

    ``rows`` come from :func:`with_next_text`. The columns are ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    texts = rows.withColumn("edited", F.coalesce(edited, F.lit("")))
    both = texts.select(
        *_PLACE,
        F.length("text").cast("long").alias("n_chars"),
        F.unhex(F.sha2("edited", 256)).alias("sha"),
        F.inline(F.array(
            F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
            F.struct(F.lit(True).alias("is_edited"), F.when(~F.col("carried"), F.col("edited")).alias("text")),
        )),
    )
    prints = fingerprint_texts(both, [*_PLACE, "n_chars", "sha", "is_edited"])
    of = lambda flag: F.max(F.when(F.col("is_edited") == flag, F.col("fingerprint")))
    paired = prints.groupBy(*_PLACE, "n_chars", "sha").agg(of(False).alias("fingerprint"), of(True).alias("edited_fingerprint"))
    following = F.lead("fingerprint").over(Window.partitionBy("grp").orderBy("turn", "doc_id", "carried"))
    return paired.withColumn("next", following).where(~F.col("carried")).select(
        "doc_id",
        "n_chars",
        F.lower(F.hex("sha")).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
