"""Near-duplicate embeddings from sorted projection passes.

In each pass the vectors of a label are ordered by a string of random
hyperplane signs and compared with their next neighbours in that order.  Near
vectors share most signs, so they stand close together in some pass.  A longer
sign signature discards neighbours that cannot be near, and the others are
verified by their cosine.  The links of all passes are united into components.

Equal vectors are compared once, and a direct link never leaves a component,
so the number of links is then counted exactly within each component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webframes.llm.vectors import comparable, matrix, usable_vectors
from webframes.operators.components import connected_components
from webframes.session import checkpoint_root

PASSES, NEIGHBOURS = 16, 32
SIGNATURE_BITS = 256
#: Vectors of a component that are compared with one another at a time.
BLOCK = 1_024


def _signed(vectors: DataFrame) -> DataFrame:
    """Add the signature and one row per pass with its sort code."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = np.array(batch.column("n").to_pylist())
            for n in sorted(set(lengths.tolist())):
                some = batch.filter(pa.array(lengths == n))
                if n not in axes:
                    axes[n] = np.random.default_rng(n).normal(size=(n, SIGNATURE_BITS + 63 * PASSES))
                signs = matrix(some.column("x"), some.num_rows) @ axes[n] > 0
                signature = np.packbits(signs[:, :SIGNATURE_BITS], axis=1)
                codes = signs[:, SIGNATURE_BITS:].reshape(-1, PASSES, 63) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [some.column("label"), some.column("n"), some.column("rep"),
                     pa.array([s.tobytes() for s in signature], pa.binary()), pa.array(list(codes))],
                    names=["label", "n", "rep", "signature", "codes"])

    return (vectors.select("label", "n", "rep", "x")
            .mapInArrow(sign, "label string, n int, rep long, signature binary, codes array<long>")
            .select("label", "n", "rep", "signature", F.posexplode("codes").alias("pass", "code")))


def _window_pairs(ordered: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b) of rows at most NEIGHBOURS places apart in a partition
    whose signatures differ in at most ``most_bits`` bits."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
            old = 0 if last is None else last.num_rows
            last = table.slice(max(0, table.num_rows - NEIGHBOURS))
            bits = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(table.num_rows, -1)
            group = table.select(["pass", "label", "n"]).to_pandas()
            group = group.ne(group.shift()).any(axis=1).cumsum().to_numpy()
            rep = table.column("rep").to_numpy()
            for step in range(1, min(NEIGHBOURS, len(rep) - 1) + 1):
                low, high = slice(max(0, old - step), len(rep) - step), slice(max(step, old), None)
                near = np.bitwise_count(bits[low] ^ bits[high]).sum(1) <= most_bits
                near &= group[low] == group[high]
                if near.any():
                    a, b = rep[low][near], rep[high][near]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _count_links(members: DataFrame, least_cosine: float) -> DataFrame:
    """(rep, near): the rows linked with each vector of a component, weighted
    by copies, itself included.  Components are compared block by block."""
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))

    def count(both: pa.Table) -> pa.Table:
        x, own = matrix(both.column("x"), both.num_rows), both.column("own").to_numpy()
        copies, near = both.column("copies").to_numpy(), np.zeros(both.num_rows, np.int64)
        low, high = np.flatnonzero(own == own.min()), np.flatnonzero(own == both.column("high")[0].as_py())
        alone = both.column("low")[0].as_py() == both.column("high")[0].as_py()
        if alone or own.min() != own.max():
            linked = x[low] @ x[high].T >= least_cosine
            near[low] = linked @ copies[high]
            if not alone:
                near[high] = linked.T @ copies[low]
        return pa.table({"rep": both.column("rep"), "near": near})

    # A vector of block i meets every block j in the group of the pair (i, j).
    return (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other"))
            .groupBy("component", "low", "high").applyInArrow(count, "rep long, near long")
            .groupBy("rep").agg(F.sum("near").alias("near")))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    ``vectors`` holds vec_id, embedding and label.  Returns one row per input
    row: vec_id, n_links (other vectors linked directly), component_id (the
    least vec_id reachable through links) and kept (whether that is its own).
    Vectors with a null label, or that can't be compared (see
    ``comparable``), or of different lengths, link with nothing.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = (usable_vectors(vectors.filter(F.col("label").isNotNull()), F.col("label").cast("string").alias("label"))
              .withColumn("n", F.size("x")))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v))
    usable = usable.withColumn("same", F.md5(F.concat_ws(",", "label", F.to_json("x")).cast("binary")))
    classes = (usable.groupBy("same").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
                                          F.first("label").alias("label"), F.first("n").alias("n"), F.first("x").alias("x"))
               .withColumn("_norm", norm).withColumn("x", F.transform("x", lambda v: v / F.col("_norm"))).drop("_norm")
               .checkpoint())
    angle = np.arccos(np.clip(least_cosine, -1, 1)) / np.pi
    # Six standard deviations more than near vectors differ by on average.
    most_bits = int(SIGNATURE_BITS * angle + 6 * np.sqrt(SIGNATURE_BITS * angle * (1 - angle)) + 1)
    order = ["pass", "label", "n", "code", "rep"]
    pairs = _window_pairs(_signed(classes).repartitionByRange(*order).sortWithinPartitions(*order), most_bits)
    cosine = F.aggregate(F.zip_with("x", "y", lambda v, w: v * w), F.lit(0.0), lambda total, v: total + v)
    x = classes.select("rep", "x")
    links = (pairs.join(x.withColumnRenamed("rep", "a"), "a")
             .join(x.select(F.col("rep").alias("b"), F.col("x").alias("y")), "b")
             .filter(cosine >= least_cosine).select("a", "b"))
    components = connected_components(links).withColumnRenamed("node", "rep").checkpoint()
    near = _count_links(classes.select("rep", "copies", "x").join(components, "rep"), least_cosine)
    results = (classes.select("same", "rep", "copies").join(components, "rep", "left").join(near, "rep", "left")
               .select("same", (F.coalesce("near", "copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    linked = usable.select("vec_id", "same").join(results, "same").drop("same")
    left_out = vectors.filter(F.col("label").isNull() | ~comparable()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(left_out).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
