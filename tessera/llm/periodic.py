"""Finding and collapsing passages that repeat themselves back to back.

A run is a stretch of words with a period: words that far apart are equal, and no
neighbouring word goes on with it. It is built of squares, a passage directly
followed by itself. ``SquareCatcher`` finds them while words are appended. Every
completed block of a power of two words is a catcher: a square of a given period
holds a block, as long as the power of two below the period, that comes again one
period later. So each appended word completes one window per block length to
compare with one earlier block, and only where they agree is the equal stretch
followed to both sides. Overlapping squares of one period make one stretch; it
stays open while appended words go on with it.

Short texts go through one catcher together, a unique word between them, so each
costs little more than splitting it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Words that a catcher takes at once.
WORDS_AT_ONCE = 1 << 19
#: Length of the smallest block: a run of LEAST_WORDS holds one that recurs for every period below twice this.
BLOCK = 8

RUNS = ArrayType(StructType().add("start", IntegerType()).add("length", IntegerType()).add("period", IntegerType()))


def _doubled(sums: np.ndarray, size: int) -> np.ndarray:
    """Checksums of all windows of ``2 * size`` words from those of ``size`` words."""
    mixed = sums[:max(0, len(sums) - size)] * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + sums[size:]


class SquareCatcher:
    """Runs with periods up to ``longest_period`` in a text that grows by appended words, given as whole numbers.

    How the words are split over calls of ``append`` makes no difference.
    """

    def __init__(self, longest_period: int):
        self.words = np.zeros(0, np.int64)
        self.longest_period = longest_period
        # Stretches as (start, end): the latest of each period, still open if it ends with the text, and long earlier ones.
        self.latest: dict[int, tuple[int, int]] = {}
        self.earlier: list[tuple[int, int, int]] = []

    def append(self, words: np.ndarray) -> None:
        """Takes further words, goes on with open stretches and catches the squares that the words complete."""
        known = len(self.words)
        self.words = np.concatenate((self.words, words))
        for period, (start, end) in self.latest.items():
            if end == known:
                self.latest[period] = (start, self._follow(known, period))
        # Stretches whose part of the text is not yet in ``covered``, see _catch.
        self.fresh = [(period, *stretch) for period, stretch in self.latest.items() if stretch[1] > known]

        largest = BLOCK
        while 2 * largest <= self.longest_period:
            largest *= 2
        self.low = max(0, known // largest - 3) * largest
        self.covered = np.zeros((len(self.words) - self.low) // BLOCK + 1, np.int64)
        sums = self.words[self.low:].astype(np.uint64)
        for size in (1, 2, 4):
            sums = _doubled(sums, size)
        end = self.low + len(sums)
        for period in range(1, BLOCK):
            blocks = np.arange(self.low, end - period, BLOCK)
            blocks = blocks[blocks + period + BLOCK > known]
            self._catch(sums, blocks, blocks + period, BLOCK, period)
        size = BLOCK
        while size <= self.longest_period and len(sums):
            windows = np.arange(max(self.low + size, known - size + 1), self.low + len(sums))
            self._catch(sums, (windows // size - 1) * size, windows, size, size)
            sums, size = _doubled(sums, size), 2 * size

    def _catch(self, sums: np.ndarray, blocks: np.ndarray, windows: np.ndarray, size: int, least_period: int) -> None:
        """Compares blocks with later windows and follows the stretch around each equal pair.

        A pair that lies in one stretch of a shorter period only shows a multiple of
        that period. ``covered`` holds where such stretches end, by the block they hold.
        """
        for period, start, end in self.fresh:
            if period < least_period:
                part = self.covered[max(0, -(-(start - self.low) // BLOCK)):-(-(end - self.low) // BLOCK)]
                np.maximum(part, end, out=part)
        self.fresh = [stretch for stretch in self.fresh if stretch[0] >= least_period]
        same = sums[blocks - self.low] == sums[windows - self.low]
        same &= windows + size > self.covered[(blocks - self.low) // BLOCK]
        for block, window in zip(blocks[same].tolist(), windows[same].tolist()):
            period = window - block
            known = self.latest.get(period, (0, 0))
            if period > self.longest_period or window + size <= known[1]:
                continue
            end = self._follow(window, period)
            if end >= window + size:
                self._keep(period, *known)
                self.latest[period] = (self._follow_back(block, period), end)
                self.fresh.append((period, *self.latest[period]))

    def _keep(self, period: int, start: int, end: int) -> None:
        if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
            self.earlier.append((start, end, period))

    def _follow(self, at: int, period: int) -> int:
        """The end of the words from ``at`` on that equal those one period before."""
        step = 16
        while at < len(self.words):
            stop = min(len(self.words), at + step)
            differ = self.words[at:stop] != self.words[at - period:stop - period]
            if differ.any():
                return at + int(differ.argmax())
            at, step = stop, 2 * step
        return at

    def _follow_back(self, at: int, period: int) -> int:
        """The start of the words before ``at`` that equal those one period later."""
        step = 16
        while at > 0:
            stop = max(0, at - step)
            differ = (self.words[stop:at] != self.words[stop + period:at + period])[::-1]
            if differ.any():
                return at - int(differ.argmax())
            at, step = stop, 2 * step
        return at

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, end, period)`` of the runs so far by start, then period; a multiple of a run's period is none."""
        for period, stretch in self.latest.items():
            self._keep(period, *stretch)
        self.latest = {period: stretch for period, stretch in self.latest.items() if stretch[1] == len(self.words)}
        periods: dict[tuple[int, int], int] = {}
        for start, end, period in self.earlier:
            periods[start, end] = min(period, periods.get((start, end), period))
        return sorted((start, end, period) for (start, end), period in periods.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by blanks, without those that a run repeats."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, end, period in runs:
            keep[start + period:end] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words).decode()


def _search(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text, all found by one catcher."""
    longest = max(map(len, texts))
    if longest < LEAST_WORDS:
        yield from ([] for _ in texts)
        return
    numbers: dict[bytes, int] = {}
    parts, starts, at = [], [], 0
    for i, words in enumerate(texts):
        starts.append(at)
        parts.append(np.fromiter(map(numbers.setdefault, words, count(at)), np.int64, len(words)))
        parts.append(np.array([-1 - i]))
        at += len(words) + 1
    stream = np.concatenate(parts)
    catcher = SquareCatcher(longest // LEAST_REPEATS)
    for first in range(0, len(stream), WORDS_AT_ONCE):
        catcher.append(stream[first:first + WORDS_AT_ONCE])
    runs = catcher.runs()
    at = 0
    for start, words in zip(starts, texts):
        own = []
        while at < len(runs) and runs[at][0] < start + len(words):
            own.append((runs[at][0] - start, runs[at][1] - start, runs[at][2]))
            at += 1
        yield own


@F.pandas_udf(StructType().add("runs", RUNS).add("text", StringType()))
def _runs_and_text(texts: pd.Series) -> pd.DataFrame:
    found, collapsed, waiting, size = [], [], [], 0

    def search() -> None:
        for words, runs in zip(waiting, _search(waiting)):
            found.append([{"start": s, "length": e - s, "period": p} for s, e, p in runs])
            collapsed.append(_collapsed(words, runs))
        waiting.clear()

    for text in texts:
        # Bytes split at exactly the blanks that separate words here, text would also at others.
        words = (text or "").encode().split()
        if waiting and size + len(words) > WORDS_AT_ONCE:
            search()
            size = 0
        waiting.append(words)
        size += len(words)
    if waiting:
        search()
    return pd.DataFrame({"runs": found, "text": collapsed})


def find_runs(df: DataFrame, text: str = "text", output: str = "periodic") -> DataFrame:
    """``df`` with a struct of a text's ``runs`` and the ``text`` without what they repeat.

    Runs are ``(start, length, period)`` in words, numbered from 0, by start and
    then period. They have at least LEAST_WORDS words and LEAST_REPEATS periods.
    The text keeps each run's first period, its words joined by one blank. A null
    or blank text has no runs and gives an empty text. Repeated rows each get
    their result, and a column already named ``output`` is replaced. Texts are
    handled alone, so nothing is shuffled.
    """
    return df.withColumn(output, _runs_and_text(F.col(text)))


def _more_repeats(a: Column, b: Column) -> Column:
    """Sorts runs by length over period, compared without a division, then start, then period."""
    by_repeats = b["length"].cast("long") * a["period"] - a["length"].cast("long") * b["period"]
    return F.coalesce(F.nullif(F.signum(by_repeats), F.lit(0.0)), F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)),
                      F.signum(a["period"] - b["period"])).cast("int")


def run_report(docs: DataFrame) -> DataFrame:
    """Per ``doc_id``: the number of runs, the one that repeats most, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text"))
    runs = F.col("periodic.runs")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), F.get(F.array_sort(runs, _more_repeats), F.lit(0)).alias("most"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("periodic.text", 256).alias("collapsed_sha256"))
    most = [F.col(f"most.{c}").cast("long").alias(c) for c in ("start", "length", "period")]
    return found.select("doc_id", "n_runs", *most, F.expr("(1000L * most.length) div most.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
