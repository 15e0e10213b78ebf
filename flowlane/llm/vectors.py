"""Link vectors of the same label whose cosine is high, by product quantisation.

Coarse centres, fitted on a bounded sample, divide the unit vectors into
lists.  A list keeps each vector's residual as one byte per subspace.  A query
probes every list that can hold a close enough vector, gets distances to the
codes from small tables, and computes exact cosines for those that are within
reach given each code's own error.  Both bounds follow from the triangle
inequality, so no link is lost to the approximation.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.llm.arrow import with_columns
from flowlane.llm.components import Groups, connected_components
from flowlane.session import scratch_path, ship_package
from flowlane.sources.tables import read_table

SIMILARITY = 0.98
#: Vectors of each length that the centres and codes are fitted on, about.
SAMPLE_VECTORS = 20_000
LISTS = 64
SUBSPACES = 8
CODES = 256
#: Members of a list, and vectors that probe it, compared in one task; more are compared block by block.
BLOCK_VECTORS = 4_000
_ROUNDING = 1e-5


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres, with a fixed seed."""
    random = np.random.default_rng(0)
    centres = points[random.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(1)
        n = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


class Quantiser:
    """Coarse centres and, per subspace, the centres of residuals."""

    def __init__(self, sample: np.ndarray, lists: int = LISTS, subspaces: int = SUBSPACES, codes: int = CODES) -> None:
        self.first = 0  # number of the first list, as lists are numbered over all vector lengths
        self.centres = _centres(sample, lists)
        residual = sample - self.centres[_squared(sample, self.centres).argmin(1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(subspaces, sample.shape[1]))
        self.codes = [_centres(residual[:, p], codes) for p in self.parts]

    def encode(self, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of some residuals, and how far each is from what its code stands for."""
        codes = np.stack([_squared(residual[:, p], c).argmin(1) for p, c in zip(self.parts, self.codes)], axis=1)
        rest = sum(((residual[:, p] - c[codes[:, j]]) ** 2).sum(1) for j, (p, c) in enumerate(zip(self.parts, self.codes)))
        return codes.astype(np.uint8), np.sqrt(rest)

    def distances(self, residual: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each residual to each coded vector, summed from one table per subspace."""
        return np.sqrt(sum(_squared(residual[:, p], c)[:, codes[:, j]] for j, (p, c) in enumerate(zip(self.parts, self.codes))))

    def probes(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list, and which lists can hold a vector within ``reach``.

        Such a vector lies nearer to its own centre, so the query is at most
        ``reach`` beyond the plane midway between that centre and the query's.
        """
        squared = _squared(vectors, self.centres)
        own = squared.argmin(1)
        between = np.sqrt(_squared(self.centres, self.centres))[own]
        return own, squared - squared[np.arange(len(own)), own][:, None] <= 2 * between * reach + _ROUNDING


def _unit(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors as doubles, and which rows have one (of ``width`` components, all finite, not all zero)."""
    rows = column.to_pylist() if not isinstance(column, list) else column
    width = width or max((len(r) for r in rows if r), default=1)
    good = np.array([r is not None and len(r) == width and None not in r for r in rows], bool)
    out = np.zeros((len(rows), width))
    if good.any():
        out[good] = np.array([r for r, g in zip(rows, good) if g], float)
    with np.errstate(all="ignore"):
        largest = np.abs(out).max(1)
        out = out / largest[:, None]
        out = out / np.sqrt((out * out).sum(1))[:, None]
    good &= np.isfinite(out).all(1) & np.isfinite(largest)
    out[~good] = 0
    return out, good


def _fit(key: tuple, table: pa.Table) -> pa.Table:
    """Quantiser of the vectors of one length."""
    sample, _ = _unit(table["vector"].combine_chunks(), key[0].as_py())
    return pa.table({"width": pa.array([key[0].as_py()], pa.int32()), "quantiser": [pickle.dumps(Quantiser(sample))]})


def _links(key: tuple, table: pa.Table, quantisers: dict[int, Quantiser], similarity: float) -> pa.Table:
    """Links between the queries and the members of one block of a list, all of one length."""
    quantiser = quantisers[len(table["vector"][0])]
    centre = quantiser.centres[key[1].as_py() - quantiser.first]
    vectors, _ = _unit(table["vector"].combine_chunks(), len(centre))
    weight, member = table["copies"].to_numpy(), table["member"].to_numpy(zero_copy_only=False)
    ids = table["id"].to_numpy()
    names, which = np.unique(ids, return_inverse=True)
    members, queries = np.flatnonzero(member), np.flatnonzero(~member)
    links, groups = np.zeros(len(names), np.int64), Groups(len(names))
    codes, error = quantiser.encode(vectors[members] - centre)
    reach = np.sqrt(2 - 2 * similarity) + error + _ROUNDING
    for first in range(0, len(queries), 256):
        block = queries[first: first + 256]
        near = quantiser.distances(vectors[block] - centre, codes) <= reach
        for i, row in zip(block, near):
            found = members[row]
            found = found[(vectors[found] @ vectors[i] >= similarity) & (ids[found] != ids[i])]
            if len(found):
                links[which[i]] += weight[found].sum()
                groups.join(which[i], which[found])
    linked = np.flatnonzero((links > 0) | (groups.of != np.arange(len(names))))
    return pa.table({"id": names[linked], "links": links[linked], "group": names[groups.of[linked]]})


def _dealt(probed: DataFrame, block_vectors: int) -> DataFrame:
    """Members and queries of every list, dealt so that each query meets each member once.

    Both are split into blocks of about ``block_vectors`` by their own number:
    a list with few members can be probed by nearly all vectors of a label.
    """
    roles = probed.select("label", "vector", "id", "copies", F.explode(F.concat(
        F.array(F.struct(F.col("own").alias("list"), F.lit(True).alias("member"))),
        F.transform("near", lambda x: F.struct(x.alias("list"), F.lit(False).alias("member"))))).alias("role")).select(
        "label", "vector", "id", "copies", "role.*")
    blocks = roles.groupBy("label", "list").agg(
        F.ceil(F.count_if("member") / block_vectors).alias("member_blocks"),
        F.ceil(F.count_if(~F.col("member")) / block_vectors).alias("query_blocks")).where("member_blocks > 0 AND query_blocks > 0")
    own, others = (F.when(F.col("member"), F.col(a)).otherwise(F.col(b)) for a, b in (
        ("member_blocks", "query_blocks"), ("query_blocks", "member_blocks")))
    dealt = roles.join(blocks, ["label", "list"]).withColumns({
        "block": F.pmod(F.xxhash64("id"), own), "other": F.explode(F.sequence(F.lit(0).cast("bigint"), others - 1))})
    return dealt.select(
        "label", "list", F.when(F.col("member"), F.col("block")).otherwise(F.col("other")).alias("members"),
        F.when(F.col("member"), F.col("other")).otherwise(F.col("block")).alias("queries"), "vector", "id", "copies", "member")


def link_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = SIMILARITY,
    sample_vectors: int = SAMPLE_VECTORS, block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (smallest id reachable by links) and kept (the id is that one).

    Vectors link when their labels are equal and their cosine is at least
    ``similarity``; only vectors of the same length are compared.  Null labels
    and ids, and vectors that are null, zero or with null or non-finite
    components, link with nothing.  Ids should be unique whole numbers; rows that share one count as
    one vector each but get the component of all of them.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
                        " AND exists(vector, x -> x <> 0)")
    alone = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").cast("bigint").alias("component_id"))
    copies = usable.groupBy("label", "vector").agg(F.min("vec_id").cast("bigint").alias("id"), F.count("*").alias("copies"))
    path = scratch_path(spark, "vectors")
    copies.write.parquet(path)
    copies = spark.read.parquet(path)
    width = F.size("vector").alias("width")
    sizes = copies.groupBy(width).agg(F.count("*").alias("n"))
    sample = copies.select("label", "vector", width).join(F.broadcast(sizes), "width").where(
        F.pmod(F.xxhash64("label", "vector"), "n") < sample_vectors).select("width", "vector")
    ship_package(spark)
    quantisers = {r.width: pickle.loads(r.quantiser) for r in sample.groupBy("width").applyInArrow(_fit, "width int, quantiser binary").collect()}
    if not quantisers:
        return alone.withColumn("kept", F.lit(True))
    lists = 0
    for quantiser in quantisers.values():
        quantiser.first = lists
        lists += len(quantiser.centres)
    shared = spark.sparkContext.broadcast(quantisers)
    reach = float(np.sqrt(2 - 2 * similarity))

    def probe(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = batch["vector"].to_pylist()
        widths = np.array([len(r) for r in rows], int)
        own, near = np.zeros(len(rows), int), [[]] * len(rows)
        for width in np.unique(widths).tolist():
            quantiser, which = shared.value[width], np.flatnonzero(widths == width)
            nearest, within = quantiser.probes(_unit([rows[i] for i in which], width)[0], reach)
            own[which] = nearest + quantiser.first
            for i, x in zip(which, within):
                near[i] = (np.flatnonzero(x) + quantiser.first).tolist()
        return [pa.array(own, pa.int32()), pa.array(near, pa.list_(pa.int32()))]

    probed = with_columns(copies, "own int, near array<int>", probe)
    path = scratch_path(spark, "probed-vectors")
    probed.write.parquet(path)
    probed = spark.read.parquet(path)
    found = _dealt(probed, block_vectors).groupBy("label", "list", "members", "queries").applyInArrow(
        lambda key, table: _links(key, table, shared.value, similarity), "id bigint, links bigint, group bigint")
    path = scratch_path(spark, "vector-links")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("group").alias("b")))
    linked = copies.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    joined = rows.join(linked, ["label", "vector"], "left").select(
        "vec_id", F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("n_links")), F.lit(0)).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", F.col("vec_id").cast("bigint"))).alias("component_id"))
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links among all embeddings of equal label."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
