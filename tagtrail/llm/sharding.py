"""Spreading documents over equally filled shards with copies kept together.

Documents with equal texts are linked.  Balanced label propagation starts from
scattered shards; in each round linked documents move to the shard that holds
most of their copies, as long as it has room for all of them, else to another
that has.  Unlinked documents then fill the shards up, so their sizes in rows
differ by at most one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.totals import running_totals
from tagtrail.session import materialize


def _pick(values: list[int], index: Column) -> Column:
    """The element of a short list, one per shard, at a 0-based index."""
    return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), index + 1)


def propagate(linked: DataFrame, rooms: list[int]) -> tuple[DataFrame, list[int]]:
    """Move linked documents (link, mix, doc_id, shard) next to their copies.

    In each round every link without a place asks for the shard where most of
    its documents are among those with room for all of them, or for any shard
    with that room.  A shard takes whole links in turn, the largest first, until
    the next one does not fit; that one and those behind it ask again.  Each
    shard asked takes one link at least, so the rounds end, namely when no
    shard can hold any link that still waits.

    Returns all rows with their place ``slot`` in ``shard``, null for links that
    no shard can hold, and the number of rows placed in each shard.
    """
    shards = len(rooms)
    taken = [0] * shards
    here = F.struct(F.count("*").alias("rows"), F.xxhash64("link", "shard"), "shard")
    waiting = materialize(
        linked.groupBy("link", "shard").agg(here.alias("here"))
        .groupBy("link").agg(F.sum("here.rows").alias("copies"),
                             F.sort_array(F.collect_list("here"), asc=False)["shard"].alias("near")))
    placed = []
    while True:
        free = [room - used for room, used in zip(rooms, taken)]
        def fits(shard: Column) -> Column:
            return _pick(free, shard) >= F.col("copies")
        able = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), fits)
        any_able = F.pmod(F.xxhash64("link", F.lit(len(placed))), F.greatest(F.size(able), F.lit(1))).cast("int")
        asking = (waiting.withColumn("shard", F.coalesce(F.get(F.filter("near", fits), F.lit(0)), F.get(able, any_able)))
                  .where("shard IS NOT NULL"))
        queued = running_totals(asking, "shard", [-F.col("copies"), F.col("link")], "copies", "_turn")
        round_ = materialize(queued.withColumn("_taken", F.col("_turn") + F.col("copies") <= _pick(free, F.col("shard"))))
        moved = {r[0]: r[1] for r in round_.where("_taken").groupBy("shard").agg(F.sum("copies")).collect()}
        if not moved:
            break
        placed.append(round_.where("_taken").select(
            F.col("link").alias("_link"), F.col("shard").alias("_shard"), F.lit(len(placed)).alias("_round"), "_turn"))
        taken = [used + moved.get(s, 0) for s, used in enumerate(taken)]
        waiting = round_.where("not _taken").select("link", "copies", "near")
    rows = linked.withColumn("slot", F.lit(None).cast("bigint"))
    if not placed:
        return rows, taken
    places = materialize(reduce(DataFrame.unionByName, placed))
    rows = materialize(linked.join(places, F.col("link") == F.col("_link"), "left").drop("_link")
                       .withColumn("_one", F.lit(1).cast("bigint")))
    settled = running_totals(rows.where("_shard IS NOT NULL").drop("shard").withColumnRenamed("_shard", "shard"), "shard",
                             [F.col(c) for c in ("_round", "_turn", "mix", "doc_id")], "_one", "slot")
    left = rows.where("_shard IS NULL").withColumn("slot", F.lit(None).cast("bigint"))
    return settled.select(*linked.columns, "slot").unionByName(left.select(*linked.columns, "slot")), taken


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, copies
    (rows with the same text), shard and slot.  Shard sizes in rows differ by
    at most one and slots run from 0 without gaps.  A null text counts as an
    empty one.  A group of copies is split only when no shard has room for it.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text)).alias("link"), F.xxhash64("doc_id").alias("mix")))
    total = rows.count()
    rooms = [total // shards + (s < total % shards) for s in range(shards)]
    groups = materialize(rows.groupBy("link").count().where("count > 1")
                         .select(F.col("link").alias("_link"), F.col("count").alias("copies")))
    scattered = (rows.join(groups, F.col("link") == F.col("_link"), "left").drop("_link")
                 .withColumn("copies", F.coalesce("copies", F.lit(1).cast("bigint")))
                 .withColumn("shard", F.pmod("mix", F.lit(shards)).cast("int")))
    linked, taken = propagate(scattered.where("copies > 1"), rooms)
    # All others fill the rooms left, in one numbering; links without a place
    # come first and stay side by side.
    others = (linked.where("slot IS NULL").drop("slot").unionByName(scattered.where("copies = 1"))
              .withColumn("_all", F.lit(0)).withColumn("_one", F.lit(1).cast("bigint")))
    order = [F.col("copies") == 1, F.when(F.col("copies") > 1, F.col("link")), F.col("mix"), F.col("doc_id")]
    numbered = running_totals(others, "_all", order, "_one", "_place")
    ends = [sum(rooms[:s + 1]) - sum(taken[:s + 1]) for s in range(shards)]
    shard = F.size(F.filter(F.array(*[F.lit(e).cast("bigint") for e in ends]), lambda end: end <= F.col("_place")))
    filled = (numbered.withColumn("shard", shard)
              .withColumn("slot", F.col("_place") - _pick([0, *ends], F.col("shard")) + _pick(taken, F.col("shard"))))
    columns = ["doc_id", "size", "text_crc32", "copies", "shard", "slot"]
    return linked.where("slot IS NOT NULL").select(columns).unionByName(filled.select(columns))
