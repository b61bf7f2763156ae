"""Perplexity of texts under a word model of trusted ones.

An interpolated modified Kneser-Ney model of three words (Chen and Goodman, 1998).  Spark
counts the n-grams of the trusted texts in shards of their hashes and joins the counts of
longer and shorter ones.  The logarithm of a text's probability is then a sum over its
n-grams: each one adds what it changes against the shorter n-gram, and what its words leave
to others as a context; n-grams that the model lacks add nothing.

The model is stored in the shared folder, where each task reads it and looks up all n-grams of
its texts.  Processes that wait for a task hold no model.  It takes 16 bytes an n-gram, so the
trusted texts must be a bounded sample.

An n-gram that only one text has says nothing about that text, so it is not used there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwindows.llm.storage import filesystem, stored
from trendwindows.llm.textbytes import Texts, combine, release_memory, text_slices, words_of
from trendwindows.session import fresh_path

_START, _END = np.uint64(1), np.uint64(2)
BLOCK_BITS = 6  # the stored model is cut by the first bits of its grams


def text_key(text: Column) -> Column:
    """Equal texts have one key, and one score."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def padded_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word, A-Z as a-z, with two starts and an end around each text."""
    words = words_of(texts, lower=True)
    some = np.unique(words.doc)
    doc = np.r_[some, some, words.doc, some]
    key = np.r_[np.full(2 * len(some), _START), words.hash, np.full(len(some), _END)]
    order = np.argsort(doc, kind="stable")
    return doc[order], key[order]


class Grams(NamedTuple):
    """Different n-grams: how often each occurs, a text that has it, and whether others have it too."""

    key: np.ndarray
    n: np.ndarray
    text: np.ndarray
    shared: np.ndarray
    first: np.ndarray  # where each one stands in ``order``
    order: np.ndarray  # of the rows that were counted


def count_grams(key: np.ndarray, text: np.ndarray, shared: np.ndarray | None = None) -> Grams:
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    low, high = (f.reduceat(text[order], first) if len(first) else text[:0] for f in (np.minimum, np.maximum))
    more = low != high
    if shared is not None and len(first):
        more |= np.logical_or.reduceat(shared[order], first)
    return Grams(key[order[first]], np.diff(np.append(first, len(key))), low, more, first, order)


def word_triples(texts: DataFrame) -> DataFrame:
    """Rows (ab, b, c, text) for every three neighbouring words a, b and c of the texts (key, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1)):
                doc, c = padded_words(part)
                at = np.flatnonzero(doc[2:] == doc[:-2])
                columns = [combine(c[:-1], c[1:])[at], c[at + 1], c[at + 2]]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x.view(np.int64)) for x in columns), pa.array(keys[part.first + doc[at]])],
                    names=["ab", "b", "c", "text"],
                )

    return texts.mapInArrow(compute, "ab bigint, b bigint, c bigint, text bigint")


def _few(n: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()


def _discounts(few: list[int]) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from how many n-grams have the counts 1 to 4."""
    n1, n2, n3, n4 = (max(1, n) for n in few)
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *np.clip(found, 0.05, (0.95, 1.95, 2.95))])


def _shard(table: pa.Table) -> tuple[Grams, np.ndarray, np.ndarray, Grams, np.ndarray]:
    """The three-word grams of a shard with their ab and b, and its two-word grams with their c.

    A two-word gram counts as often as different words precede it.
    """
    ab, b, c = (table[x].to_numpy().view(np.uint64) for x in ("ab", "b", "c"))
    three = count_grams(combine(ab, c), table["text"].to_numpy())
    at = three.order[three.first]
    two = count_grams(combine(b[at], c[at]), three.text, three.shared)
    return three, ab[at], b[at], two, c[at][two.order[two.first]]


def chances(grams: Grams, context: np.ndarray, shorter: np.ndarray, less: np.ndarray):
    """Chance of each gram's last word after its context, what the shorter gram gives to it, and
    the contexts with the share that each leaves to shorter grams."""
    less = less[np.minimum(grams.n, 3)]
    known = count_grams(context, grams.text, grams.shared)
    place = np.empty(len(context), np.int64)
    place[known.order] = np.repeat(np.arange(len(known.key)), known.n)
    total = np.bincount(place, grams.n, len(known.key))
    rest = np.bincount(place, less, len(known.key)) / np.maximum(total, 1)
    below = rest[place] * shorter
    return (grams.n - less) / np.maximum(total, 1)[place] + below, below, known, rest


def train(trusted: DataFrame) -> tuple[str, float]:
    """The model of the texts (key, text) and the logarithm of an unknown word's probability.

    Word triples are dealt to shards by their middle word.  A shard then has all that counts
    of three- and two-word grams and their contexts need; only the counts of single words, as many
    as the bounded sample has different words, are joined across shards.  The model is a stored
    table with rows (gram, value, only); its folder is returned.  ``only`` is the lower half of the
    key of the one text that has the gram, null if there are more.  It is written in blocks of
    neighbouring grams, so that a task can put it in order block by block.
    """
    spark = trusted.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    triples = stored(word_triples(trusted).withColumn("shard", F.pmod("b", F.lit(parts)).cast("int")), "word-triples")
    triples = triples.repartition(parts, "shard").groupBy("shard")

    def count(table: pa.Table) -> pa.Table:
        three, _, _, two, last = _shard(table)
        one = count_grams(last, two.text, two.shared)
        columns = [pa.array([x]) for x in (_few(three.n), _few(two.n), one.key.view(np.int64), one.n, one.text, one.shared)]
        return pa.table(columns, names=["three", "two", "word", "n", "text", "shared"])

    counts = stored(triples.applyInArrow(
        count, "three array<bigint>, two array<bigint>, word array<bigint>, n array<bigint>, text array<bigint>, shared array<boolean>"
    ), "word-counts")
    few = counts.agg(*[F.coalesce(F.sum(F.col(c)[i]), F.lit(0)) for c in ("three", "two") for i in range(4)]).first()
    words = counts.select(F.explode(F.arrays_zip("word", "n", "text", "shared")).alias("x")).groupBy("x.word").agg(
        F.sum("x.n").alias("n"), F.min("x.text").alias("text"),
        (F.bool_or("x.shared") | (F.min("x.text") != F.max("x.text"))).alias("shared")).toPandas()
    words = words.sort_values("word")
    word, n = words["word"].to_numpy(np.int64), words["n"].to_numpy(np.int64)
    less = _discounts(_few(n))[np.minimum(n, 3)]
    total = max(int(n.sum()), 1)
    unknown = (less.sum() or 1) / total / (len(n) + 1)
    p = (n - less) / total + unknown
    less_three, less_two = _discounts(list(few[:4])), _discounts(list(few[4:]))

    def model(table: pa.Table) -> pa.Table:
        three, ab, b, two, last = _shard(table)
        middle = b[two.order[two.first]]
        p_two, below_two, one_context, rest_one = chances(two, middle, p[np.searchsorted(word, last.view(np.int64))], less_two)
        shorter = np.empty(len(three.key))
        shorter[two.order] = np.repeat(p_two, two.n)
        p_three, below_three, two_context, rest_two = chances(three, ab, shorter, less_three)
        rows = [(three, p_three / below_three), (two, p_two / below_two), (one_context, rest_one), (two_context, rest_two)]
        return _rows([x for x, _ in rows], np.log(np.concatenate([v for _, v in rows])))

    single = Grams(word.view(np.uint64), n, words["text"].to_numpy(np.int64), words["shared"].to_numpy(bool), n, n)
    schema = "gram bigint, value float, text bigint, shared boolean"
    rows = triples.applyInArrow(model, schema).union(spark.createDataFrame(_rows([single], np.log(p / unknown)), schema))
    only = F.when(~F.bool_or("shared") & (F.min("text") == F.max("text")), F.min("text").bitwiseAND(0xFFFFFFFF))
    path = fresh_path(spark, "word-model")
    blocks = rows.withColumn("block", F.shiftright("gram", 64 - BLOCK_BITS).cast("int")).repartition("block")
    blocks.groupBy("block", "gram").agg(  # a gram that is a context too has a value for either
        F.sum("value").cast("float").alias("value"), only.alias("only")).write.partitionBy("block").parquet(path)
    return path, float(np.log(unknown))


def _rows(grams: list[Grams], value: np.ndarray) -> pa.Table:
    key, text, shared = (np.concatenate([getattr(g, c) for g in grams]) for c in ("key", "text", "shared"))
    return pa.table({"gram": key.view(np.int64), "value": value.astype(np.float32), "text": text, "shared": shared})


class Model(NamedTuple):
    """N-grams in order, their values, and the texts that alone have them."""

    gram: np.ndarray
    value: np.ndarray
    only: np.ndarray
    unknown: float


def read_model(path: str, unknown: float) -> Model:
    files, folder = filesystem(path)
    schema = pa.schema({"gram": pa.int64(), "value": pa.float32(), "only": pa.int64(), "block": pa.int32()})
    blocks = ds.partitioning(pa.schema([schema.field("block")]), flavor="hive")
    stored_model = ds.dataset(folder, schema, filesystem=files, format="parquet", partitioning=blocks)
    n = stored_model.count_rows()
    model = Model(np.empty(n, np.int64), np.empty(n, np.float32), np.empty(n, np.uint32), unknown)
    end = 0
    for block in range(-(1 << BLOCK_BITS - 1), 1 << BLOCK_BITS - 1):
        rows = stored_model.to_table(["gram", "value", "only"], filter=ds.field("block") == block, use_threads=False)
        gram = rows["gram"].to_numpy()
        order = np.argsort(gram)
        start, end = end, end + len(gram)
        model.gram[start:end] = gram[order]
        model.value[start:end] = rows["value"].to_numpy()[order]
        only = rows["only"].fill_null(-1).to_numpy()  # nobody has half a key of -1, nearly
        model.only[start:end] = only.astype(np.uint32)[order]
    del rows, gram, only, order
    release_memory()
    return model


def _values(model: Model, gram: np.ndarray, text: np.ndarray) -> np.ndarray:
    """What n-grams of some texts (given by their keys) add."""
    known, value, only, _ = model
    if not len(known):
        return np.zeros(len(gram))
    order = np.argsort(gram)  # neighbouring look-ups meet in the cache
    at = np.empty(len(gram), np.int64)
    at[order] = np.searchsorted(known, gram[order])
    at = np.minimum(at, len(known) - 1)
    return np.where((known[at] == gram) & (only[at] != text.astype(np.uint32)), value[at], 0)


def word_perplexity(model: Model, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text (given with its :func:`text_key`), and the logarithm of its
    perplexity by word."""
    sizes, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
    for part in text_slices(texts):
        n = len(part.offsets) - 1
        doc, word = padded_words(part)
        pair = combine(word[:-1], word[1:])
        two, three = doc[1:] == doc[:-1], doc[2:] == doc[:-2]
        triple = combine(pair[:-1], word[2:])
        # the second start is a context, the first is not
        docs = np.r_[doc[1:][two], doc[1:][two], doc[2:][three]]
        gram = np.r_[word[1:][two], pair[two], triple[three]].view(np.int64)
        sums = np.bincount(docs, _values(model, gram, keys[part.first + docs]), n)
        words = np.maximum(np.bincount(doc, minlength=n) - 3, 0)
        sizes.append(words)
        scores.append(-(sums / (words + 1) + model.unknown))
    return np.concatenate(sizes), np.concatenate(scores)
