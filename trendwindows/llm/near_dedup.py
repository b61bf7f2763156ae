"""Near-duplicate documents by MinHash, banding and exact verification.

1. A text is the set of its word shingles.  Equal sets form one node, whatever their
   number; only the document with the smallest id goes on.
2. Fast similarity sketching (Dahlgaard et al., 2017) gives a set ``BINS`` coordinates.
   In each round every shingle is hashed to a bin and a value; later rounds fill only
   bins that are still empty, and a last series of rounds fills each bin for certain.
   Two sets agree in a coordinate with a probability equal to their similarity.
3. Sets that agree in a whole band of coordinates are candidates.  Each one is compared
   in full with the smallest member of its buckets, which joins most groups of copies.
4. Where a bucket's members are not all joined, those outside its largest part are
   compared with all members inside tasks, in cells of bounded size.  Sketches rule out
   most pairs and full sets decide about the rest, each pair in the first bucket it
   shares.  Only links that join two parts leave a task, never more than it has members.

Links are confirmed on the full sets.  With 32 bands of 4 coordinates, a pair at the
threshold of 0.8 misses all buckets with a probability of 4.7e-8.  Sketches rule it out
if they agree in less than the threshold minus ``DEVIATIONS`` standard deviations, with a
probability of 2.7e-8.  So at most 7.5e-8 of such pairs are missed in all, and fewer of
more similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwindows.llm.components import connected_components
from trendwindows.llm.storage import stored
from trendwindows.llm.textbytes import Texts, combine, mix, text_slices, words_of

BINS = 128
BAND = 4
BLOCK = 1000  # members of a bucket that a task compares with as many others
DEVIATIONS = 6  # by which the sketches of a linked pair may fall short of the threshold

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct shingle of ``width`` words, sorted by both.

    A-Z count as a-z.  A text with fewer words has all of them as its one shingle.
    """
    words = words_of(texts, lower=True)
    n = np.bincount(words.doc, minlength=len(texts.offsets) - 1)
    key, size = words.hash, np.minimum(n[words.doc], width)
    shingle = key.copy()
    for k in range(1, width):
        longer = np.flatnonzero(size[: len(key) - k] > k)
        shingle[longer] = combine(shingle[longer], key[longer + k])
    place = np.arange(len(key)) - (np.cumsum(n) - n)[words.doc]
    whole = place + size <= n[words.doc]
    doc, shingle = words.doc[whole], shingle[whole]
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    first = np.ones(len(doc), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    return doc[first], shingle[first]


def sketches(doc: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """A row of ``BINS`` coordinates for each of ``n`` sets (all ones for an empty set)."""
    sketch = np.full((n, BINS), _EMPTY)
    flat = sketch.reshape(-1)
    for turn in range(BINS):
        if not len(doc):
            return sketch
        value = mix(shingle + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        at = doc * BINS + (value & np.uint64(BINS - 1)).astype(np.int64)
        np.minimum.at(flat, at, (np.uint64(turn) << np.uint64(40)) | (value >> np.uint64(24)))
        if turn % 4 == 0 or turn < 4:
            open_sets = (sketch == _EMPTY).any(1)
            still = open_sets[doc]
            doc, shingle = doc[still], shingle[still]
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, int)
    for place in range(BINS if len(doc) else 0):
        value = mix(shingle + np.uint64((BINS + place) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        least = np.minimum.reduceat(value >> np.uint64(24), first) | np.uint64((BINS + place) << 40)
        rows = doc[first]
        sketch[rows, place] = np.minimum(sketch[rows, place], least)
    return sketch


def sketched(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """A row for each document: ``id``, ``n`` (set size), ``set`` (hash of the whole
    set), ``bands`` (a bucket key for each band) and ``sketch`` (a byte a coordinate)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                n = len(part.offsets) - 1
                doc, shingle = shingle_sets(part, width)
                size = np.bincount(doc, minlength=n)
                sums = [np.r_[np.uint64(0), np.cumsum(x, dtype=np.uint64)] for x in (mix(shingle), mix(~shingle))]
                ends = np.r_[0, np.cumsum(size)]
                whole = np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], 1)
                sketch = sketches(doc, shingle, n)
                bands = np.broadcast_to(np.arange(BINS // BAND, dtype=np.uint64), (n, BINS // BAND))
                for k in range(BAND):
                    bands = combine(bands, sketch[:, k::BAND])
                rows = pa.array(np.arange(n + 1) * (BINS // BAND), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, n),
                        pa.array(size, pa.int64()),
                        pa.array([w.tobytes() for w in whole], pa.binary()),
                        pa.ListArray.from_arrays(rows, pa.array(bands.reshape(-1).view(np.int64))),
                        pa.array([s.tobytes() for s in (mix(sketch) >> np.uint64(56)).astype(np.uint8)], pa.binary()),
                    ],
                    names=["id", "n", "set", "bands", "sketch"],
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, n bigint, set binary, bands array<bigint>, sketch binary"
    return docs.select(key, text).mapInArrow(compute, schema)


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``percent`` % of their union
    in common.  ``texts`` has a row (id, text) for each id; ``pairs`` is a stored table, whose
    size Spark knows when it plans the joins."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for lo in range(0, batch.num_rows, 200):
                rows = batch.slice(lo, 200)
                sets = []
                for column in (2, 3):
                    for part in text_slices(rows.column(column), 1 << 30):
                        doc, shingle = shingle_sets(part, width)
                        sets.append((np.bincount(doc, minlength=rows.num_rows), combine(mix(doc.astype(np.uint64)), shingle)))
                (size_a, a), (size_b, b) = sets
                both = np.intersect1d(a, b, assume_unique=True)
                doc_of = np.repeat(np.arange(rows.num_rows), size_a)
                common = np.bincount(doc_of[np.isin(a, both, assume_unique=True)], minlength=rows.num_rows)
                similar.append((100 * common >= percent * (size_a + size_b - common)) & (common > 0))
            if similar:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1)], names=["a", "b"]
                ).filter(pa.array(np.concatenate(similar)))

    kind = texts.schema["id"].dataType.simpleString()
    paired = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    # no other text is moved twice; as the pairs grow with the corpus, they are never broadcast
    texts = texts.join(paired.hint("shuffle_hash"), "id", "left_semi")
    with_a = pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
    with_both = with_a.join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(verify, f"a {kind}, b {kind}")


def set_bytes(texts: DataFrame, width: int) -> DataFrame:
    """Rows (id, shingles): the sorted shingle set of each text, 32 bits a shingle."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                n = len(part.offsets) - 1
                doc, shingle = shingle_sets(part, width)  # sorted, and so are their upper halves
                ends = np.r_[0, np.cumsum(np.bincount(doc, minlength=n))].tolist()
                short = (shingle >> np.uint64(32)).astype(np.uint32)
                sets = pa.array([short[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, n), sets], names=["id", "shingles"])

    return texts.select("id", "text").mapInArrow(compute, f"id {texts.schema['id'].dataType.simpleString()}, shingles binary")


def joining_links(cell: pa.Table, bucket: int, percent: int) -> list[tuple]:
    """Links (a, b) in a cell that join different parts: as few as keep them together.

    Rows are (id, label, sketch, bands, shingles, left); those of the left side are
    compared with the others.  Pairs that share an earlier bucket are left to that one.
    """
    left, right = cell.filter(cell["left"]), cell.filter(pc.invert(cell["left"]))
    if not len(left) or not len(right):
        return []
    least = percent / 100 - DEVIATIONS * (percent / 100 * (1 - percent / 100) / BINS) ** 0.5
    root: dict = {}

    def part(label):
        while (above := root.get(label, label)) != label:
            root[label] = label = root.get(above, above)
        return label

    def grid(column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.stack([np.frombuffer(v, kind) for v in t[column].to_pylist()]) for t in (left, right))

    (a_sketch, b_sketch) = grid("sketch", np.uint8)
    a_bands, b_bands = (np.array(t["bands"].to_pylist(), np.int64) for t in (left, right))
    b_ids, b_label = right["id"].to_pylist(), right["label"].to_pylist()
    b_sets = [np.frombuffer(v, np.uint32) for v in right["shingles"].to_pylist()]
    links = []
    for i, (a, label, raw) in enumerate(zip(*(left[c].to_pylist() for c in ("id", "label", "shingles")))):
        mine = np.frombuffer(raw, np.uint32)
        for j in np.flatnonzero((b_sketch == a_sketch[i]).mean(1) >= least).tolist():
            if part(label) == part(b_label[j]):
                continue
            if b_bands[j][np.argmax(b_bands[j] == a_bands[i])] != bucket:
                continue
            other = b_sets[j]
            at = np.minimum(np.searchsorted(mine, other), len(mine) - 1)
            common = int((mine[at] == other).sum())
            if 100 * common >= percent * (len(mine) + len(other) - common):
                links.append((a, b_ids[j]))
                root[part(label)] = part(b_label[j])
    return links


def missing_links(
    buckets: DataFrame, nodes: DataFrame, labels: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Links (a, b) that join parts of a bucket: all parts that full sets link.

    ``buckets`` has rows (bucket, id), ``nodes`` (id, sketch, bands), ``labels`` (id, label)
    for the nodes that are joined to another.
    """

    def search(key: tuple, cell: pa.Table) -> pa.Table:
        links = joining_links(cell, key[0].as_py(), percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, cell["id"].type), "b": pa.array(b, cell["id"].type)})

    name = nodes.schema["id"].dataType.simpleString()
    member = buckets.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    parts = member.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("most"), F.count("*").alias("parts")
    ).where("parts > 1")
    chosen = stored(member.join(mixed, "bucket"), "buckets")
    needed = stored(chosen.select("id").distinct(), "members")
    sets = set_bytes(texts.join(needed.hint("shuffle_hash"), "id", "left_semi"), width).dropDuplicates(["id"])
    known = nodes.select("id", "sketch", "bands").join(sets, "id")
    rows, columns = F.ceil((F.col("size") - F.col("most.n")) / BLOCK), F.ceil(F.col("size") / BLOCK)

    def cells(is_left: bool, own: str, own_blocks, other: str, other_blocks) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), own_blocks).alias(own)
        others = F.explode(F.sequence(F.lit(0).cast("bigint"), other_blocks - 1)).alias(other)
        some = chosen.where("label != most.label") if is_left else chosen
        return some.select("bucket", "id", "label", F.lit(is_left).alias("left"), block, others)

    sides = cells(True, "i", rows, "j", columns).unionByName(cells(False, "j", columns, "i", rows))
    return sides.join(known, "id").groupBy("bucket", "i", "j").applyInArrow(search, f"a {name}, b {name}")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """A row for each document: the key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest key that a
    document reaches over links, and the document that has it is kept.  Texts without
    words, null ones included, are linked with nothing.  Rows that share a key count as
    one document for links.  Null keys are linked but never kept for others.
    """
    rows = stored(sketched(docs, key, text, width), "sketches")
    filled = rows.where("n > 0 and id is not null")
    same = filled.groupBy("set", "n").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    nodes = stored(same, "sketches")
    buckets = nodes.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(buckets.join(shared.drop("n"), "bucket"), "buckets")

    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    first = buckets.where("first < id").groupBy("id").agg(F.min("first").alias("b")).withColumnRenamed("id", "a")
    links = stored(similar_pairs(stored(first, "pairs"), texts, width, percent), "links")
    labels = connected_components(links).withColumnsRenamed({"node": "id", "component": "label"})
    more = missing_links(buckets.select("bucket", "id"), nodes, labels, texts, width, percent)
    components = connected_components(links.union(stored(more, "links")))

    found = nodes.select("set", "n", F.col("id").alias("node")).join(components, "node", "left")
    whole = found.select("set", "n", F.coalesce("component", "node").alias("component"))
    joined = rows.select("id", "n", "set").join(whole, ["set", "n"], "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
