"""Near-duplicate documents by HyperMinHash.

A document is its set of distinct word shingles. Documents with equal sets form a class, and one of
each class goes on. Of its shingles' hashes, every register keeps the least one, as the number of its
leading zeros and the mantissa bits that follow. Bands of registers bring similar documents into
common buckets; the registers then estimate the Jaccard similarity, corrected for registers that
agree by chance. What the estimates connect is confirmed on the full shingle sets.

Neither step lists the pairs of a group. A task holds a block of a group (or two blocks of a larger
one), searches it breadth first, and returns one link for each document reached, which is enough for
connected components. Every pair that could join two components is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.hashing import HashedTexts, mix, text_slices
from rollcall.operators.components import connected_components
from rollcall.session import shared_dir

REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
#: How far, in standard errors, an estimate may fall short before a pair is given up.
MARGIN = 4.0

#: What a task holds of a group: documents with their registers, or shingles of full sets.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1_000_000

_BORROW = np.argsort(np.random.default_rng(2).random((REGISTERS, REGISTERS)), axis=1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``words`` words, in order of the texts.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for part in text_slices(texts):
        hashes, first = HashedTexts(part).words()
        rolled = np.full(max(0, len(hashes) - words + 1), words, np.uint64)
        for i in range(words):
            rolled = mix(rolled + hashes[i : i + len(rolled)])
        for start, stop in zip(first[:-1], first[1:]):
            if stop - start >= words:
                yield np.unique(rolled[start : stop - words + 1])
            else:
                whole = np.full(min(1, stop - start), stop - start, np.uint64)
                for i in range(start, stop):
                    whole = mix(whole + hashes[i : i + 1])
                yield whole


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of HyperMinHash registers for each set that is not empty.

    The low bits of a hash choose its register. Of the other bits the register keeps the least
    value's exponent, which counts its leading zeros, and the first mantissa bits. A register that
    no hash chose takes the value of the first filled one in an order of its own.
    """
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    least = np.full(len(sets) * REGISTERS, np.iinfo(np.uint64).max)
    np.minimum.at(least, row * REGISTERS + (hashes % np.uint64(REGISTERS)).astype(np.int64), hashes // np.uint64(REGISTERS) + np.uint64(1))
    least = least.reshape(len(sets), REGISTERS)
    filled = least < np.iinfo(np.uint64).max
    bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    packed = (bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)
    for start in range(0, len(sets), 256):
        rows = filled[start : start + 256]
        packed[start : start + 256] = np.take_along_axis(packed[start : start + 256], _BORROW[np.arange(REGISTERS), rows[:, _BORROW].argmax(axis=2)], axis=1)
    return packed


def similarity(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of a document to others, from registers and set sizes: the share
    of equal registers, less those that unequal values let agree."""
    equal = (others == one).mean(axis=1)
    chance = 0.7213 / 2**MANTISSA_BITS * size * sizes / (size + sizes) ** 2.0
    return (equal - chance) / (1 - chance)


def _search(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what ``linked(member, others)`` connects, found breadth first: one from the
    first member of each component to each other member."""
    rest = np.arange(count)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = linked(reached.pop(), rest)
            for member in rest[near]:
                yield root, member
                reached.append(member)
            rest = rest[~near]


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal keys, of batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        new[0] = not held
        for key in keys:
            values = batch[key].to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
            new[0] |= bool(held) and held[-1][key][-1].as_py() != values[0]
        starts = np.flatnonzero(new)
        if held and len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, starts[0])])
            held = []
        for start, stop in zip(starts[:-1], starts[1:]):
            yield pa.Table.from_batches([batch.slice(start, stop - start)])
        held.append(batch.slice(starts[-1]) if len(starts) else batch)
    if held:
        yield pa.Table.from_batches(held)


def _in_blocks(members: DataFrame, group: str, blocks: DataFrame) -> DataFrame:
    """Each member once for every pair of blocks that its own is part of.

    ``blocks`` has the number of blocks of each group; a group of one block gives one pair.
    """
    own = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(blocks, group).withColumn("own", own.cast("long")).withColumn("other", other)
    # with several blocks, a block need not meet itself: it does in each pair that it is part of
    dealt = dealt.where("blocks = 1 OR own <> other")
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other", "blocks")


def document_sets(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` (equal for equal sets) and ``registers`` (null for an
    empty set) of every row of ``documents``."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch["text"]):
                sets = list(shingle_sets(part, words))
                sums = [(np.sum(s, dtype=np.uint64), np.sum(mix(s), dtype=np.uint64), len(s)) for s in sets]
                packed = registers(sets)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(done, len(part)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([np.array(x, np.uint64).tobytes() for x in sums], pa.binary()),
                    pa.array([row.tobytes() if len(s) else None for s, row in zip(sets, packed)], pa.binary()),
                ], names=["doc_id", "n_shingles", "digest", "registers"])
                done += len(part)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(features, f"doc_id {kind}, n_shingles long, digest binary, registers binary")


def _estimated_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all documents whose registers look similar enough."""
    width = 2 * BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))))
    keys = sets.select("doc_id", F.explode(bands).alias("bucket"))
    blocks = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"))
    members = _in_blocks(keys, "bucket", blocks).join(sets.select("doc_id", "n_shingles", "registers"), "doc_id")
    members = members.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    least = percent / 100

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["bucket", "low", "high"]):
            rows = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            sizes = group["n_shingles"].to_numpy()

            def similar(one: int, rest: np.ndarray) -> np.ndarray:
                smaller, larger = np.minimum(sizes[one], sizes[rest]), np.maximum(sizes[one], sizes[rest])
                error = np.sqrt(least * (1 - least) / np.minimum(smaller, REGISTERS))
                return (100 * smaller >= percent * larger) & (similarity(rows[one], rows[rest], sizes[one], sizes[rest]) >= least - MARGIN * error)

            yield _link_batch(group["doc_id"], _search(len(sizes), similar))

    return members.mapInArrow(search, _link_schema(sets)).distinct()


def _confirmed_links(documents: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect the documents of each cluster whose full shingle sets are similar enough.

    ``clusters`` has ``doc_id``, ``n_shingles`` and ``component``.
    """
    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = _in_blocks(clusters.select("doc_id", "component"), "component", blocks)
    members = members.join(documents.select("doc_id", "text"), "doc_id")
    members = members.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["component", "low", "high"]):
            sets = [s for texts in group["text"].chunks for s in shingle_sets(texts, words)]
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            marked = np.zeros(len(distinct), bool)

            def similar(one: int, rest: np.ndarray) -> np.ndarray:
                near = 100 * np.minimum(sizes[one], sizes[rest]) >= percent * np.maximum(sizes[one], sizes[rest])
                own = numbers[starts[one] : starts[one + 1]]
                marked[own] = True
                shared = np.array([np.count_nonzero(marked[numbers[starts[i] : starts[i + 1]]]) for i in rest[near]], np.int64)
                marked[own] = False
                near[near] = 100 * shared >= percent * (sizes[one] + sizes[rest[near]] - shared)
                return near

            yield _link_batch(group["doc_id"], _search(len(sizes), similar))

    return members.mapInArrow(search, _link_schema(documents)).distinct()


def _link_schema(documents: DataFrame) -> str:
    kind = documents.schema["doc_id"].dataType.simpleString()
    return f"src {kind}, dst {kind}"


def _link_batch(ids: pa.ChunkedArray, links: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(list(links), np.int64).reshape(-1, 2)
    ids = pa.concat_arrays(ids.chunks)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(pairs[:, i])) for i in (0, 1)], names=["src", "dst"])


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    Documents are linked when their sets of shingles of ``words`` words have a Jaccard similarity of
    ``percent`` per cent or more. ``component_id`` is the smallest ``doc_id`` reachable over links,
    and the document that bears it is ``kept``.

    Letters A-Z count as a-z, words end at white space. Null or empty texts are linked with nothing.
    Rows that share a ``doc_id`` count as one document. A row without ``doc_id`` gets the component
    of the documents with its very set, or none, and is kept only if there are none.
    """
    shared_dir(documents.sparkSession)  # checkpoints need a folder
    sets = document_sets(documents, words).checkpoint()
    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = filled.join(classes.select(F.col("first_id").alias("doc_id"), "digest"), ["digest", "doc_id"]).dropDuplicates(["digest", "doc_id"]).checkpoint()
    loose = connected_components(_estimated_links(firsts, percent)).withColumnRenamed("node", "doc_id")
    clusters = firsts.select("doc_id", "n_shingles").join(loose, "doc_id").checkpoint()
    links = _confirmed_links(documents, clusters, words, percent)
    # documents of one id but different texts are one node
    found = connected_components(links).select(F.col("node").alias("first_id"), "component")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "first_id"))
    return (sets.join(classes, "digest", "left").join(found, "first_id", "left")
            .withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))
