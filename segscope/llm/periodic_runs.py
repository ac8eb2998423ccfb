"""Stretches of words that repeat themselves, found on a grammar of the text.

Re-Pair replaces pairs of neighbouring symbols that occur more than once by a
new symbol, again and again, until every text is one symbol.  Each symbol has
a boundary between its two parts.  A run of repetitions lies in the text of
some symbol and crosses its boundary there, so it is enough to look for runs
across the boundary once per symbol, however often the symbol occurs.  The
runs are then copied to all places of the symbol, and those inside a longer
run of the same period are dropped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
#: Words of several texts that share a grammar; a longer text is worked on alone.
BATCH_WORDS = 1 << 18
#: Pairs of a boundary and a period that are looked at together.
CHUNK = 1 << 20
#: Moduli and base of the hashes that tell whether two stretches are equal.
PRIMES = (2147483647, 2147483629)
BASE = 1103515245


class Symbols(NamedTuple):
    """Every place where two symbols were joined: a number per symbol, and where its text starts, its second part starts, and it ends."""

    name: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _chosen(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which pairs at the places ``at`` to replace in one step: those of higher rank than the pairs around them.

    None overlaps another.  In a stretch of one pair, as in ``a a a a``, every
    other one is taken.
    """
    apart = at[1:] != at[:-1] + 1
    change = np.r_[True, apart | (rank[1:] != rank[:-1])]
    first = np.flatnonzero(change)
    last = np.r_[first[1:], len(at)] - 1
    before = np.where(np.r_[True, apart][first], 0, rank[first - 1])
    behind = np.where(np.r_[apart, True][last], 0, np.r_[rank, 0][last + 1])
    size = np.where((rank[first] > before) & (rank[first] > behind), (last - first) // 2 + 1, 0)
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(first, size) + 2 * step


def grammar(words: np.ndarray, texts: np.ndarray) -> Symbols:
    """Join the words of each text to one symbol.  ``texts`` numbers the text of each word, ascending."""
    symbol, start, fresh = words.astype(np.int64), np.arange(len(words) + 1), int(words.max(initial=0)) + 1
    inner = np.r_[texts[1:] == texts[:-1], False][: len(words)]
    # Pairs that may occur more than once; one that occurs once never comes back.
    open_, found = inner.copy(), []
    while inner.any():
        at = np.flatnonzero(open_)
        if len(at):
            pair = symbol[at] * fresh + symbol[at + 1]
            order = np.argsort(pair)
            change = np.flatnonzero(np.r_[True, np.diff(pair[order]) != 0])
            count = np.diff(np.r_[change, len(at)])
            # Frequent pairs come first; equal counts are ordered by the pair.
            rank = np.empty(len(at), np.int64)
            rank[order] = np.repeat(np.where(count > 1, count * len(at) + np.arange(len(count)), 0), count)
            open_[at[rank == 0]] = False
            at, rank = at[rank > 0], rank[rank > 0]
        if len(at):
            taken = _chosen(at, rank)
            at = at[taken]
            names = fresh + np.unique(rank[taken], return_inverse=True)[1]
        else:
            # No pair is left twice: join neighbours from the start of each text on.
            first = np.flatnonzero(np.r_[True, ~inner[:-1]])
            place = np.arange(len(symbol)) - np.repeat(first, np.diff(np.r_[first, len(symbol)]))
            at = np.flatnonzero(inner & (place % 2 == 0))
            names = fresh + np.arange(len(at))
        found.append((names, start[at], start[at + 1], start[at + 2]))
        fresh += len(names)
        if len(open_) and open_.any():
            open_[at] = inner[at + 1]
            before = at[at > 0] - 1
            open_[before] = inner[before]
            open_[at + 1] = open_[at]
        symbol[at], inner[at] = names, inner[at + 1]
        stay = np.ones(len(start), bool)
        stay[at + 1] = False
        symbol, inner, open_, start = symbol[stay[:-1]], inner[stay[:-1]], open_[stay[:-1]], start[stay]
    return Symbols(*map(np.concatenate, zip(*found))) if found else Symbols(*[np.empty(0, np.int64)] * 4)


class Equality:
    """Says how far two places of a text agree, by hashes of all its beginnings."""

    def __init__(self, words: np.ndarray):
        self.words, self.sums = words, []
        for prime in PRIMES:
            power = np.ones(len(words) + 1, np.int64)
            size, step = 1, BASE % prime
            while size < len(power):
                power[size : 2 * size] = power[: min(size, len(power) - size)] * step % prime
                size, step = 2 * size, step * step % prime
            mixed = (words * 48271 + 11) % prime * 69621 % prime
            self.sums.append((prime, power, np.r_[0, np.cumsum(mixed * power[:-1] % prime)] % prime))

    def equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether ``n`` words from ``a`` on are those from ``b`` on, ``a <= b``."""
        same = np.ones(len(a), bool)
        for prime, power, sums in self.sums:
            same &= (sums[a + n] - sums[a]) % prime * power[b - a] % prime == (sums[b + n] - sums[b]) % prime
        return same

    def agree(self, a: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, ``most`` at most, from ``a`` on (or up to ``a``, going back) equal those a period later."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            n = (low + high + 1) // 2
            from_ = a - n if back else a
            same = self.equal(from_, from_ + period, n)
            low, high = np.where(same, n, low), np.where(same, high, n - 1)
        return low


def _runs_across(equality: Equality, start: np.ndarray, middle: np.ndarray, end: np.ndarray, min_words: int, min_repeats: int):
    """``(symbol, start, length, period)`` of the runs that cross the middle of some symbols' texts, by trying all periods."""
    words, most = equality.words, (end - start) // min_repeats
    symbol = np.repeat(np.arange(len(start)), most)
    period = np.arange(len(symbol)) - np.repeat(np.cumsum(most) - most, most) + 1
    out = []
    # A run across the middle repeats, a period later, the last word before it or the word a period before the first behind it.
    for back in (np.ones_like(period), period):
        at = middle[symbol] - back
        kept = (at >= start[symbol]) & (at + period < end[symbol])
        kept[kept] = words[at[kept]] == words[at[kept] + period[kept]]
        s, q, i = symbol[kept], period[kept], at[kept]
        behind = equality.agree(i, q, end[s] - q - i, back=False)
        before = equality.agree(i, q, i - start[s], back=True)
        length = before + behind + q
        long_ = length >= np.maximum(min_words, min_repeats * q)
        out.append(np.stack([s, i - before, length, q])[:, long_])
    return np.concatenate(out, axis=1)


def find_runs(words: np.ndarray, texts: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs in some texts as rows ``(start, length, period)``, by start and period.

    A run is a stretch of at least ``min_words`` words and ``min_repeats``
    times its smallest period that no neighbouring word continues.
    """
    symbols = grammar(words, texts)
    long_ = symbols.end - symbols.start >= min_words
    name, start, middle, end = (column[long_] for column in symbols)
    _, first, kind = np.unique(name, return_index=True, return_inverse=True)
    equality, found = Equality(words), []
    cost = np.cumsum((end - start)[first] // min_repeats)
    for part in np.split(np.arange(len(first)), np.searchsorted(cost, np.arange(CHUNK, cost[-1] if len(cost) else 0, CHUNK))):
        own = first[part]
        symbol, at, length, period = _runs_across(equality, start[own], middle[own], end[own], min_words, min_repeats)
        found.append(np.stack([part[symbol], at - start[own][symbol], length, period]))
    symbol, shift, length, period = np.concatenate(found, axis=1)
    # Every symbol's runs at every place where the symbol stands.
    places = np.argsort(kind, kind="stable")
    counts = np.bincount(kind, minlength=len(first))
    copies = counts[symbol]
    run = np.repeat(np.arange(len(symbol)), copies)
    place = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies) + (np.cumsum(counts) - counts)[symbol][run]
    runs = np.unique(np.stack([start[places[place]] + shift[run], length[run], period[run]], axis=1), axis=0)
    return _longest(runs)


def _longest(runs: np.ndarray) -> np.ndarray:
    """Runs that lie in no other run of their period, each with its smallest period only."""
    start, length, period = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))].T
    end = start + length
    size = end.max(initial=0) + 1
    reach = np.maximum.accumulate(period * size + end)
    kept = np.r_[True, (period * size + end)[1:] > reach[:-1]][: len(period)]
    start, length, period = start[kept], length[kept], period[kept]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    runs = np.stack([start, length, period], axis=1)[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _one_batch(texts: list[list[bytes]], min_words: int, min_repeats: int) -> list[list[tuple[int, int, int]]]:
    sizes = np.array([len(words) for words in texts])
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), min_words, min_repeats)
    ends = np.cumsum(sizes)
    own = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= (ends - sizes)[own]
    out = [[] for _ in texts]
    for text, run in zip(own.tolist(), runs.tolist()):
        out[text].append(tuple(run))
    return out


def text_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each list of words."""
    out, batch, size = [], [], 0
    for words in texts:
        if batch and size + len(words) > BATCH_WORDS:
            out += _one_batch(batch, min_words, min_repeats)
            batch, size = [], 0
        batch.append(words)
        size += len(words)
    return out + (_one_batch(batch, min_words, min_repeats) if batch else [])


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without the repetitions: of each run only the first period stays."""
    stay = np.ones(len(words), bool)
    for start, length, period in runs:
        stay[start + period : start + length] = False
    return b" ".join([w for w, s in zip(words, stay.tolist()) if s]).decode("utf-8", "surrogatepass") if runs else b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``(doc_id, runs, collapsed)``: the runs of each whole text, and the text with one period left of each.

    ``runs`` holds structs ``(start, length, period)`` in words, by start and
    period; words are separated by ASCII white space and compared as they are.
    ``collapsed`` joins the remaining words by single spaces.  A null or empty
    text has no runs and comes back empty.  Repeated rows are treated alike;
    other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    names = ("start", "length", "period")

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch[at : at + 1024]
                texts = [(t or "").encode("utf-8", "surrogatepass").split() for t in part.column(1).to_pylist()]
                runs = text_runs(texts, min_words, min_repeats)
                short = pa.array([collapsed(*pair) for pair in zip(texts, runs)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([[dict(zip(names, r)) for r in own] for own in runs], kind), short], ["doc_id", "runs", "collapsed"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repetitive one, and checksums of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; of equal
    ones the first counts, then that of the smaller period.  Without a run
    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times
    length by period, rounded down) are null.
    """
    ordered = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = collapse_runs(docs).withColumn("top", F.array_max(ordered))
    found = found.select("*", (-F.col("top.col2")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.col3")).alias("period"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period", F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
