"""Exact top-k search by inner product over integer vectors.

Every query is scored against every candidate, block by block. What leaves a
block are histogram counts: a first pass counts scores in wide bins, further
passes refine the one bin that holds a query's k-th score until it is a single
value. A last pass returns the scores at or above it, ties to smaller ids.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.frames import saved

#: Rows of a block in the mean; a task scores one block of queries against one of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 1 << 20
#: Bits by which a histogram pass refines the bins of the one before.
BITS = 10


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and a matrix of the integer vectors, shorter ones filled up with zeros."""
    column = table.column("v").combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return table.column("id").to_numpy(), out


def _scores(queries: pa.Table, table: pa.Table):
    """Yield (query rows, candidate ids, scores, mask of other rows) for a few queries at a time."""
    width = max(pc.max(pc.list_value_length(t.column("v"))).as_py() for t in (queries, table))
    query_ids, q = _matrix(queries, width)
    ids, c = _matrix(table, width)
    # Sums below 2^53 are exact in floating point, which multiplies matrices much faster.
    if float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * width < 2**53:
        q, c = q.astype(np.float64), c.astype(np.float64)
    step = max(1, SCORES_AT_ONCE // len(ids))
    for at in range(0, len(q), step):
        rows = slice(at, at + step)
        yield rows, ids, (q[rows] @ c.T).astype(np.int64), ids != query_ids[rows, None]


def _count(queries: pa.Table, table: pa.Table, k: int, shift: int) -> pa.Table:
    """Counts of scores per query and bin, for the bins that may hold the k-th score.

    A query's ``bin`` is the one found at the previous width, null in the first pass.
    """
    out = []
    if len(queries) and len(table):
        ids = queries.column("id").to_numpy()
        parent = queries.column("bin").to_numpy()
        for rows, _, scores, other in _scores(queries, table):
            bins = scores >> shift
            if queries.column("bin").null_count == 0:
                other &= (bins >> BITS) == parent[rows, None]
            for i, (own, keep) in enumerate(zip(bins, other, strict=True)):
                values, counts = np.unique(own[keep], return_counts=True)
                above = np.cumsum(counts[::-1])[::-1] - counts
                out += [(ids[rows][i], b, n) for b, n in zip(values[above < k].tolist(), counts[above < k].tolist(), strict=True)]
    columns = list(zip(*out, strict=True)) or [[], [], []]
    return pa.table([pa.array(x, pa.int64()) for x in columns], names=["id", "bin", "n"])


def _select(queries: pa.Table, table: pa.Table, k: int) -> pa.Table:
    """Scores above each query's k-th value, and of those equal to it the k smallest ids."""
    out = []
    if len(queries) and len(table):
        ids, least = queries.column("id").to_numpy(), queries.column("bin").to_numpy()
        for rows, candidates, scores, other in _scores(queries, table):
            for i, j in enumerate(range(*rows.indices(len(ids)))):
                hit = np.flatnonzero(other[i] & (scores[i] >= least[j]))
                best = hit[np.lexsort((candidates[hit], -scores[i][hit]))[:k]]
                out += [(ids[j], candidates[b], scores[i][b]) for b in best]
    columns = list(zip(*out, strict=True)) or [[], [], []]
    return pa.table([pa.array(x, pa.int64()) for x in columns], names=["id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "v") -> DataFrame:
    """Each query's ``k`` highest inner products with all other rows.

    ``vector_col`` holds arrays of longs; rows for which ``is_query`` is true are
    the queries. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer other rows gets
    all of them. Rows with a null id, null vector or null component take no part,
    fully repeated rows count once, an id's differing vectors each; missing
    trailing components count as zero. Products must fit 64 bits.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = usable.where("id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)").dropDuplicates(["id", "v"])
    usable = saved(usable, "vectors")
    largest = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    total, asking, norm = usable.agg(F.count("*"), F.count_if("asks"), F.max(largest)).first()
    query_blocks, blocks = -(-asking // QUERY_BLOCK) or 1, -(-total // CANDIDATE_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = usable.where("asks").select("id", "v", block(query_blocks).alias("qb"), each(blocks).alias("cb"))
    candidates = usable.select(F.col("id").alias("id"), F.col("v").alias("v"), block(blocks).alias("cb"), each(query_blocks).alias("qb")).groupBy("qb", "cb")

    def scored(state: DataFrame | None, function, schema: str) -> DataFrame:
        asked = queries.withColumn("bin", F.lit(None).cast("long")) if state is None else queries.join(state, "id")
        return asked.groupBy("qb", "cb").cogroup(candidates).applyInArrow(function, schema)

    state, bits = None, max(1, int(norm or 1).bit_length() + 1)
    for shift in range((bits - 1) // BITS * BITS, -1, -BITS):
        bins = scored(None if state is None else state.select("id", "bin"), partial(_count, k=k, shift=shift), "id bigint, bin bigint, n bigint").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        needed = F.lit(k) if state is None else F.col("needed")
        bins = bins if state is None else bins.join(state.select("id", "needed"), "id")
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        bins = bins.withColumn("reached", F.sum("n").over(down)).withColumn("bins_left", F.lead("bin").over(down))
        # The bin where the running count reaches k; with fewer scores in all, the lowest one.
        found = bins.where((F.col("reached") - F.col("n") < needed) & ((F.col("reached") >= needed) | F.col("bins_left").isNull()))
        state = saved(found.select("id", "bin", (needed - F.col("reached") + F.col("n")).alias("needed")), "kth-bins")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = scored(state.select("id", "bin"), partial(_select, k=k), "id bigint, vec_id bigint, score bigint")
    ranked = hits.withColumnRenamed("id", "query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_k_of_embeddings(embeddings: DataFrame, every: int = 50, scale: int = 256, k: int = 5) -> DataFrame:
    """Top-k search over float vectors turned into integers: floor of ``scale`` times each component.

    Queries are the rows whose id is divisible by ``every``. Rows with a null or
    non-finite component take no part.
    """
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return top_k(embeddings.where(finite).select("vec_id", whole.alias("v")), F.col("vec_id") % every == 0, k)
