"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its pairs of neighbouring words, each with the
number of times it occurs.  For every term and sample, two gamma variates and a uniform
one, which depend on the term only, turn the weight into a step and a key; the term with
the least key and its step are the sample (Ioffe, 2010).  Two texts agree in a sample with
a probability equal to their generalised Jaccard similarity, sum of minima over sum of
maxima of the weights.  A fingerprint writes 16 bits of each sample's hash in hexadecimal,
so different samples look equal once in 65,536 times, however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwindows.operators.scan import range_index
from trendwindows.llm.textbytes import combine, mix, text_slices, words_of

SAMPLES = 64
_CHUNK = 512
_LEVELS = 1 << 16
_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


@lru_cache(maxsize=1)
def gamma_levels() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2 in the middle of ``_LEVELS`` equal parts."""
    x = np.geomspace(1e-4, 40, 1 << 18)
    return np.interp((np.arange(_LEVELS) + 0.5) / _LEVELS, -np.expm1(-x) - x * np.exp(-x), x).astype(np.float32)


def variates(term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma variate r, uniform beta and logarithm of gamma variate c of each term and sample."""
    draws = mix(mix(term)[:, None] + _SEEDS).view(np.uint16).reshape(len(term), SAMPLES, 4)
    part = np.float32(1 / _LEVELS)
    # the sum of two exponential variates has shape 2
    c = -np.log((draws[..., 0] + np.float32(0.5)) * part * ((draws[..., 1] + np.float32(0.5)) * part))
    return gamma_levels()[draws[..., 2]], draws[..., 3] * part, np.log(c)


def weighted_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: number of texts, then text, term and count of the distinct terms, by text.

    The term of a text with one word is that word; without words there is none.
    """
    for part in text_slices(texts):
        n = len(part.offsets) - 1
        words = words_of(part)
        same = words.doc[1:] == words.doc[:-1]
        doc, term = words.doc[:-1][same], combine(words.hash[:-1], words.hash[1:])[same]
        alone = np.bincount(words.doc, minlength=n)[words.doc] == 1
        doc, term = np.r_[doc, words.doc[alone]], np.r_[term, words.hash[alone]]
        order = np.lexsort((term, doc))
        doc, term = doc[order], term[order]
        first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])][: len(doc)])
        yield n, doc[first], term[first], np.diff(np.r_[first, len(doc)])


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of ``SAMPLES`` 16-bit samples for each text; zeros for one without words."""
    found = [np.zeros((0, SAMPLES), np.uint16)]
    for n, doc, term, count in weighted_terms(texts):
        least = np.full((n, SAMPLES), np.inf, np.float32)
        sample = np.zeros((n, SAMPLES), np.uint64)
        log_count = np.log(count).astype(np.float32)
        for lo in range(0, len(doc), _CHUNK):
            here, terms, weight = (x[lo : lo + _CHUNK] for x in (doc, term, log_count))
            r, beta, log_c = variates(terms)
            steps = np.zeros(r.shape, np.float32)
            often = np.flatnonzero(weight)
            steps[often] = np.floor(weight[often, None] / r[often] + beta[often])
            keys = log_c - r * (steps - beta + 1)
            first = np.flatnonzero(np.r_[True, here[1:] != here[:-1]])
            lowest = np.minimum.reduceat(keys, first, axis=0)
            text = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(here)]))
            # backwards, so that of equal keys the smallest term, which comes first, stays
            row, column = (x[::-1] for x in np.nonzero(keys == lowest[text]))
            won = np.empty(lowest.shape, np.uint64)
            won[text[row], column] = combine(terms[row], steps[row, column].astype(np.uint64))
            rows = here[first]
            better = lowest < least[rows]
            least[rows] = np.where(better, lowest, least[rows])
            sample[rows] = np.where(better, won, sample[rows])
        found.append(np.where(np.isinf(least), 0, mix(sample) >> np.uint64(48)).astype(np.uint16))
    return np.concatenate(found)


def as_text(signature: np.ndarray) -> list[str]:
    """Fingerprints in hexadecimal, four digits for each sample."""
    return [row.tobytes().hex() for row in signature.astype(">u2")]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples: the estimate of the generalised Jaccard similarity."""
    return (a == b).mean(1)


def fingerprint(text: str = "text"):
    """Column with the fingerprint of a text column; null is an empty text."""

    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(as_text(signatures(texts)), pa.string())

    return compute(F.col(text))


def followed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of ``docs`` in ranges of the key, sorted by descending key, so that the row
    after each row of its own is the next document.

    Each range ends with a copy (``own`` is false) of the row that follows it; after the
    last row of all comes the first.  Null keys are the lowest.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = range_index(docs.where(F.col(key).isNotNull()), [key], parts)
    rows = docs.select(at.alias("_range"), F.col(key), F.col(text))
    firsts = rows.groupBy("_range").agg(F.max(key).alias("_first")).orderBy(F.desc("_range")).collect()
    before = [firsts[-1], *firsts[:-1]] if firsts else []
    table = docs.sparkSession.createDataFrame(
        [(r["_range"], r["_first"], b["_range"]) for r, b in zip(firsts, before)],
        f"_in int, _first {docs.schema[key].dataType.simpleString()}, _to int",
    )
    is_first = (F.col("_range") == F.col("_in")) & F.col(key).eqNullSafe(F.col("_first"))
    marked = rows.join(F.broadcast(table), is_first, "left")  # a row for each range
    targets = F.array(
        F.struct(F.col("_range").alias("range"), F.lit(True).alias("own")),
        F.struct(F.col("_to").alias("range"), F.lit(False).alias("own")),
    )
    spread = marked.select(F.explode(targets).alias("at"), key, text).where("at.range is not null")
    return (
        spread.select("at.range", "at.own", key, text)
        .repartition(parts, "range")
        .sortWithinPartitions("range", F.desc("own"), F.desc_nulls_last(key), F.desc_nulls_last(text))
    )


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's last half is taken from the next document in descending key order.
    Columns: the key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (to the copy) and ``near_next`` (to the next
    document).  A null text is empty; equal texts have equal fingerprints.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last row, which still lacks the next one
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                rows = pa.Table.from_batches([batch.slice(lo, 1000)])
                rows = rows if rest is None else pa.concat_tables([rest, rows])
                rest = rows.slice(len(rows) - 1)
                own = np.flatnonzero(rows["own"].to_numpy()[:-1])
                texts = [t or "" for t in rows[text].to_pylist()]
                edited = [edited_text(texts[i], texts[i + 1]) for i in own]
                all_signatures = signatures(pa.array(texts, pa.string()))
                changed = signatures(pa.array(edited, pa.string()))
                mine = all_signatures[own]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows[key].combine_chunks().take(pa.array(own)),
                        pa.array([len(texts[i]) for i in own], pa.int64()),
                        pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                        pa.array(as_text(mine), pa.string()),
                        pa.array(as_text(changed), pa.string()),
                        pa.array(likeness(mine, changed)),
                        pa.array(likeness(mine, all_signatures[own + 1])),
                    ],
                    names=names,
                )

    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kind = docs.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    return followed(docs, key, text).mapInArrow(compare, schema)
