"""Periodic runs of words in texts: every stretch that repeats a phrase at least twice in a row.

A run of period p is a stretch in which words p apart are equal and that no neighbour extends. It
holds at least p such equal pairs side by side, so one of them starts at a multiple of p. For each
period only those grid positions are tried, n/1 + n/2 + n/3 + ... in all; where both words agree,
the number of equal words to the right and to the left gives the whole run.

These extensions cost the same however long they are. Positions whose remainder modulo 31 is in a
difference cover are sampled; any two positions reach samples after the same few steps. Only
suffixes that start at samples are sorted, by blocks of 31 words, and a table of range minima over
the common blocks of neighbours in that order answers for any two of them. The steps before and
after are compared word by word.

All texts of a slice are handled at once as one array of word hashes with a unique word after each
text."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import flat_utf8, mixed, slices, word_bounds, word_hashes

#: Every difference modulo 31 lies between two of these remainders.
COVER = np.array([1, 5, 11, 24, 25, 27])
PERIOD = 31
#: Fewest words of a run.
LEAST_WORDS = 12
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _shifts() -> np.ndarray:
    """Steps from remainders i and j until both are in the cover."""
    inside = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    both = np.array([[inside[i : i + PERIOD] & inside[j : j + PERIOD] for j in range(PERIOD)] for i in range(PERIOD)])
    return both.argmax(2)


_SHIFT = _shifts()
_PLACE = np.searchsorted(COVER, np.arange(PERIOD))


class Extensions:
    """How many words agree from two positions on, for an array that ends in a unique word."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Place of every sampled suffix in sorted order, and range minima (by powers of two) of the
        blocks that neighbours in that order have in common."""
        size = len(self.words)
        ends = mixed(np.arange(1, 2 * PERIOD, dtype=np.uint64))
        block, width = np.concatenate([self.words, ends]), 1
        while width < PERIOD:
            step = min(width, PERIOD - width)
            block, width = mixed(block[:-step] * np.uint64(3) + block[step:]), width + step
        samples = (np.arange(0, size, PERIOD)[:, None] + COVER).ravel()
        samples = samples[: np.searchsorted(samples, size)]
        names = [np.unique(block[samples], return_inverse=True)[1]]
        count = len(samples)
        while count and names[-1].max() < count - 1:
            ahead = len(COVER) << (len(names) - 1)
            later = np.full(count, -1)
            later[: max(count - ahead, 0)] = names[-1][ahead:]
            names.append(np.unique(names[-1] * (count + 1) + later + 1, return_inverse=True)[1])
        order = np.argsort(names[-1])
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), np.int64)
        for level in range(len(names) - 1, -1, -1):
            ahead = len(COVER) << level
            known = (left < count) & (right < count)
            same = np.zeros(len(left), bool)
            same[known] = names[level][left[known]] == names[level][right[known]]
            common[same] += 1 << level
            left[same] += ahead
            right[same] += ahead
        minima = [common.astype(np.int32)]
        while len(minima[-1]) > 1 << (len(minima) - 1):
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return names[-1], minima

    def _common_blocks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Equal blocks of 31 words from two sampled positions on."""
        places, minima = self._sorted
        at = [places[x // PERIOD * len(COVER) + _PLACE[x % PERIOD]] for x in (first, second)]
        low, high = np.minimum(*at), np.maximum(*at)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(minima[k][low[own]], minima[k][high[own] - (1 << k)])
        return found

    def _compare(self, first: np.ndarray, second: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from two positions on, compared one by one and `most` at the most."""
        count = np.zeros(len(first), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            at = count[going]
            going = going[self.words[first[going] + at] == self.words[second[going] + at]]
            count[going] += 1
            going = going[count[going] < most[going]]
        return count

    def common(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Equal words from `first` and from `second` on, which differ."""
        shift = _SHIFT[first % PERIOD, second % PERIOD]
        count = self._compare(first, second, shift)
        far = np.flatnonzero(count == shift)
        if len(far):
            # Most positions differ at once; only those that agree further need the sorted samples.
            a, b = first[far] + shift[far], second[far] + shift[far]
            near = self._compare(a, b, np.full(len(far), PERIOD))
            count[far] += near
            longer = near == PERIOD
            a, b, far = a[longer], b[longer], far[longer]
            if len(far):
                blocks = self._common_blocks(a, b) * PERIOD
                count[far] += blocks - PERIOD + self._compare(a + blocks, b + blocks, np.full(len(far), PERIOD))
        return count


def _grid(begins: np.ndarray, sizes: np.ndarray, low: int, high: int) -> tuple[np.ndarray, ...]:
    """Positions, periods and steps to try for periods from `low` to below `high`, for texts of so
    many words from `begins` on."""
    last = np.minimum(sizes // 2, high - 1)
    texts = np.flatnonzero((last >= low) & (sizes >= LEAST_WORDS))
    periods = last[texts] - low + 1
    text = np.repeat(texts, periods)
    period = low + np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods)
    step = np.maximum(LEAST_WORDS - period, period)
    tries = (sizes[text] - period - 1) // step + 1
    number = np.arange(tries.sum()) - np.repeat(np.cumsum(tries) - tries, tries)
    step = np.repeat(step, tries)
    return np.repeat(begins[text], tries) + number * step, np.repeat(period, tries), step


def find_runs(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period. `words` are hashes of all
    texts one after another, and text k has those from firsts[k] to firsts[k + 1]."""
    sizes = np.diff(firsts)
    total = len(words) + len(sizes)
    begins = firsts[:-1] + np.arange(len(sizes))
    padded = mixed(np.arange(total, dtype=np.uint64) + np.uint64(1 << 40))
    inner = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)
    padded[inner] = words
    ahead = Extensions(padded)
    # The reversed array begins with the last text's end word; another one closes it.
    back = Extensions(np.concatenate([padded[::-1], mixed(np.array([1 << 50], np.uint64))]))
    found = np.zeros((3, 0), np.int64)
    inside = np.full(total, -1)
    low = 1
    while low <= sizes.max(initial=0) // 2:
        at, period, step = _grid(begins, sizes, low, 2 * low)
        # A pair inside a known run whose period divides this one leads to that run again.
        known = inside[at]
        again = (known >= 0) & (padded[at] == padded[at + period])
        held = np.flatnonzero(again)
        again[held] = (at[held] + period[held] < found[1][known[held]]) & (period[held] % found[2][known[held]] == 0)
        keep = (padded[at] == padded[at + period]) & ~again
        at, period, step = at[keep], period[keep], step[keep]
        right = ahead.common(at, at + period)
        left = back.common(total - at, total - at - period)
        runs = left + right >= step
        new = np.stack([(at - left)[runs], (at + period + right)[runs], period[runs]])
        found = np.concatenate([found, new], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        found = found[:, np.flatnonzero(np.diff(found[0] * (total + 1) + found[1], prepend=-1))]
        # Longer runs are written last, so they are the ones remembered where runs overlap.
        long = np.argsort(found[1] - found[0], kind="stable")
        long = long[found[1][long] - found[0][long] >= 4 * low]
        for run in long:
            inside[found[0][run] : found[1][run]] = run
        low *= 2
    found = found[:, np.lexsort((found[2], found[0]))]
    text = np.searchsorted(begins, found[0], "right") - 1
    return found[0] - text, found[1] - text, found[2]


def _described(texts: pa.Array) -> pa.Array:
    """Runs and collapsed text of every text of a slice."""
    data, offsets = flat_utf8(texts)
    words, firsts = word_hashes(data, offsets, exact=True)
    start, end, period = find_runs(words, firsts)
    cuts = np.searchsorted(start, firsts)
    text = np.repeat(np.arange(len(texts)), np.diff(cuts))
    fields = [pa.array(x) for x in (start - firsts[text], end - start, period)]
    runs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type)))

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    opens = before[:-1] == np.repeat(before[firsts[:-1]], np.diff(firsts))
    low, high = word_bounds(data, offsets) if len(data) else (np.zeros(0, np.int64),) * 2
    # A kept word takes the gap before it along, unless it is the first that its text keeps.
    low = (low - ~opens)[kept]
    mark = np.zeros(len(data) + 1, np.int8)
    np.add.at(mark, low, 1)
    np.add.at(mark, high[kept], -1)
    stays = np.cumsum(mark[:-1], dtype=np.int8) > 0
    gaps = np.zeros(len(data) + 1, bool)
    gaps[low[~opens[kept]]] = True
    joined = np.where(gaps[:-1], np.uint8(0x20), data)[stays]
    ends = np.concatenate([[0], np.cumsum(stays)])[offsets]
    collapsed = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(joined))
    return pa.StructArray.from_arrays([runs, collapsed.cast(pa.string())], names=["runs", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` as a struct `row`, its `runs` and the `collapsed` text.

    Words are what white space separates, compared as written and numbered from 0. `runs` has the
    start, length and smallest period (in words) of every run of at least 12 words and two periods,
    by start and period; runs may overlap. `collapsed` has the words that no run repeats, that is
    each run's first period alone, joined by single spaces. A null or empty text has no run and an
    empty collapsed text. Texts are whole, however long; one text is handled by one task."""

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def describe(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("runs", _RUNS), ("collapsed", pa.string())])
        return pa.concat_arrays([pa.array([], kind), *[_described(part).cast(kind) for part in slices(texts)]])

    return docs.select(F.struct("*").alias("row"), describe(F.col(text)).alias("found")).select("row", "found.*")


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document of `docs` (`doc_id`, `text`) the number of runs, the longest one (the first, then the
    one of smallest period among equals), and digests of all runs and of the collapsed text."""
    run = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(run(r), F.lit("\n"))), "")
    found = with_runs(docs.select("doc_id", "text")).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return found.select(
        "doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"), period.alias("period"),
        F.expr("(-longest.shorter * 1000) div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
