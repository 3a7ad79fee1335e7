"""Graph jobs over edge tables: adjacency, sinks, PageRank and neighbour aggregates.

PageRank is a loop of DataFrame steps. Edges are hash-partitioned by source, and by
part of a source with very many of them, once and kept, so each round's join with the ranks (hash-partitioned by vertex
after the previous round's aggregation) does not reshuffle the edges. Sums
into popular targets are combined map-side. Each round's ranks are
checkpointed to the session's checkpoint folder, which keeps the plan a fixed
size however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import partitions_for
from tessera.session import checkpoint_dir


def parse_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """(src, dst) text pairs from lines of exactly two whitespace-separated tokens."""
    toks = F.split(F.trim(F.col(line), F.lit(" \t\r\n")), r"\s+", -1)
    return (lines.select(toks.alias("t")).where((F.size("t") == 2) & (F.col("t")[0] != ""))
            .select(F.col("t")[0].alias("src"), F.col("t")[1].alias("dst")))


def adjacency(edges: DataFrame) -> DataFrame:
    """Per source: distinct targets sorted ascending and their count."""
    return (edges.distinct().groupBy("src")
            .agg(F.sort_array(F.collect_list("dst")).alias("targets"))
            .select("src", "targets", F.size("targets").cast("long").alias("degree")))


def vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def with_sinks(edges: DataFrame) -> DataFrame:
    """Every vertex with its targets; vertices that only receive edges get an empty list."""
    adj = adjacency(edges).select(F.col("src").alias("id"), "targets")
    return (vertices(edges).join(adj, "id", "left")
            .select("id", F.coalesce("targets", F.array().cast("array<string>")).alias("targets"),
                    F.col("targets").isNull().alias("is_sink")))


# Edges of one source that stay together.
SOURCE_PART = 100_000


def _weighted_edges(edges: DataFrame, part_size: int) -> tuple[DataFrame, DataFrame]:
    """Distinct edges with 1 / out-degree of their source, and the degree and number of parts of each source.

    The edges of a source are dealt into parts, so one that has half of all edges fills many tasks.
    """
    e = edges.distinct()
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg")).withColumn("parts", F.ceil(F.col("deg") / part_size).cast("int"))
    deg = deg.persist()  # callers release it
    weighted = e.join(deg, "src").select("src", F.pmod(F.xxhash64("dst"), "parts").cast("int").alias("part"), "dst",
                                         (F.lit(1.0) / F.col("deg")).alias("w"))
    return weighted.repartition(partitions_for(edges), "src", "part").persist(), deg


def _contributions(w_edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Sums of the ranks that reach each vertex; ``ranks`` go to every part of their vertex, none for sinks."""
    copies = ranks.where("parts > 0").select(F.col("id").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (w_edges.join(copies, ["src", "part"])
            .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("c")))


def pagerank(edges: DataFrame, iters: int = 10, damping: float = 0.85, part_size: int = SOURCE_PART) -> DataFrame:
    """Unnormalised PageRank: start 1, rank = (1 - d) + d * sum(rank(u) / deg(u)).

    Every vertex keeps a row; one with no incoming contribution gets 1 - d.
    """
    checkpoint_dir(edges.sparkSession)
    w_edges, parts = _weighted_edges(edges, part_size)
    verts = vertices(edges).join(parts.select(F.col("src").alias("id"), "parts"), "id", "left").fillna(0, "parts").persist()
    ranks = verts.select("id", "parts", F.lit(1.0).alias("rank"))
    for _ in range(iters):
        contrib = _contributions(w_edges, ranks)
        ranks = (verts.join(contrib, "id", "left")
                 .select("id", "parts", (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        ranks = ranks.checkpoint(eager=True)
    for used in (w_edges, verts, parts):
        used.unpersist()
    return ranks.select("id", "rank")


def pagerank_normalized(edges: DataFrame, iters: int = 20, damping: float = 0.9,
                        part_size: int = SOURCE_PART) -> DataFrame:
    """PageRank that sums to 1: start 1/N, rank = (1 - d)/N + d * (S/N + sum(rank(u) / deg(u))),
    S being the previous round's total rank on vertices without out-edges.
    """
    checkpoint_dir(edges.sparkSession)
    w_edges, parts = _weighted_edges(edges, part_size)
    verts = vertices(edges).join(parts.select(F.col("src").alias("id"), "parts"), "id", "left").fillna(0, "parts").persist()
    n = verts.count()
    ranks = verts.select("id", "parts", F.lit(1.0 / n).alias("rank"))
    for _ in range(iters):
        sink_mass = ranks.agg(F.coalesce(F.sum(F.when(F.col("parts") == 0, F.col("rank"))), F.lit(0.0))).first()[0]
        contrib = _contributions(w_edges, ranks)
        ranks = (verts.join(contrib, "id", "left")
                 .select("id", "parts", (F.lit((1.0 - damping) / n) +
                                        F.lit(damping) * (F.lit(float(sink_mass) / n) +
                                                          F.coalesce("c", F.lit(0.0)))).alias("rank")))
        ranks = ranks.checkpoint(eager=True)
    for used in (w_edges, verts, parts):
        used.unpersist()
    return ranks.select("id", "rank")


def numeric_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """(src, dst) as 64-bit integers from two-token lines; parallel edges kept."""
    e = parse_edges(lines, line)
    return (e.select(F.col("src").try_cast("long").alias("src"), F.col("dst").try_cast("long").alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def aggregate_neighbors(edges: DataFrame, attr_src: Column, attr_dst: Column, send_when) -> DataFrame:
    """Messages src -> dst where ``send_when`` holds; count and mean carried attribute per receiver."""
    msgs = edges.select(F.col("dst").alias("id"), attr_src.alias("a"), attr_dst.alias("b")).where(
        send_when(F.col("a"), F.col("b")))
    return msgs.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.avg("a").alias("mean_attr"))
