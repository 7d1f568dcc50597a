"""Document quality: a kernel model over document statistics with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.storage import written

#: Kinds of bytes whose share of a text is a statistic.
BYTE_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
              b".,;:?'\"()-", b"!", b"#$%&*+=@^~_", b"|<>[]{}/\\`"]
STATISTICS = len(BYTE_KINDS) + 7
#: Random features, folds that calibrate each other, and bins of raw scores.
FEATURES, FOLDS, BINS = 160, 4, 2000
#: Least number of tasks that sum labelled rows, and the most rows that one of them sums.
TASKS, TASK_ROWS = 12, 100_000


def text_statistics(text: Column) -> Column:
    """Statistics of whole texts as an array of doubles; a null text counts as empty."""
    kinds = np.full(256, len(BYTE_KINDS), dtype=np.uint8)
    for k, members in enumerate(BYTE_KINDS):
        kinds[list(members)] = k

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        raw = pc.fill_null(texts, "").cast(pa.binary())
        out = np.zeros((len(raw), STATISTICS))
        for row, value in zip(out, raw, strict=True):
            data = np.frombuffer(value.as_buffer(), np.uint8)
            if n := len(data):
                kind = kinds[data]
                row[:len(BYTE_KINDS) + 1] = np.bincount(kind, minlength=len(BYTE_KINDS) + 1) / n
                marks = (kind >= 5) & (kind < len(BYTE_KINDS))
                words = value.as_py().split()
                count = len(words) + 1
                row[-6:] = (np.count_nonzero(marks[1:] & marks[:-1]) / n, np.log1p(n), np.log1p(n / count),
                            np.log1p(n / (np.count_nonzero(kind == 4) + 1)),
                            sum(map(eq, words, words[1:])) / count, len(set(words)) / count)
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, STATISTICS, dtype=np.int32), pa.array(out.ravel()))

    return measure(text)


def _matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), STATISTICS)


@dataclass
class QualityModel:
    """Ridge weights over random Fourier features, one column for each left-out fold and one for all rows."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines at random frequencies, whose products approximate a Gaussian kernel, and a constant."""
        random = np.random.default_rng(7)
        frequencies = random.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES))
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ frequencies + shifts) * np.sqrt(2 / FEATURES), np.ones((len(z), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        """Uncalibrated scores in 0 to 1, one column for each column of weights."""
        return np.clip((self.features(statistics) @ self.weights + 0.5) / 2, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics)[:, -1] * BINS, np.arange(BINS + 1), self.levels)


def isotonic_levels(bins: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Non-decreasing share of positives over all bins: neighbours out of order are pooled."""
    blocks: list[list[float]] = []
    for at, n, good in zip(bins, counts, positives, strict=True):
        blocks.append([good, n, at, at])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            good, n, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + good, blocks[-1][1] + n, blocks[-1][2], last]
    middle = [(first + last) / 2 for _, _, first, last in blocks]
    return np.interp(np.arange(BINS + 1), middle, [good / n for good, n, _, _ in blocks])


def add_in_rounds(sums: DataFrame, parts: int, most: int = TASKS) -> np.ndarray:
    """The sum of the arrays of doubles of ``parts`` tasks (``part``, ``sums``).

    Groups of at most ``most`` arrays are added by tasks until no more than that are left for the driver.
    """
    def add(key: tuple, group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in group["sums"])
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})

    while parts > most:
        parts = -(-parts // most)
        sums = sums.withColumn("part", (F.col("part") % parts).cast("int")).groupBy("part").applyInArrow(add, "part int, sums binary")
    return sum(np.frombuffer(r["sums"]) for r in sums.toLocalIterator())


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows with ``statistics``, ``label`` (0 or 1) and ``fold`` (0 to 3).

    Each task sums the normal equations of its rows, and tasks add these up until
    the driver gets a fixed number of small matrices to solve.  The calibration sees only
    scores of models that were fitted without the row's fold.  Rows without a label
    are left out; with no labelled row at all, every score is 0.5.
    """
    rows = written(labelled.where("label is not null and statistics is not null")
                   .select("statistics", F.col("label").cast("double").alias("label"), "fold"), "labelled")
    moments = rows.select(*(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS))).first()
    size = FEATURES + 1
    model = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros((size, FOLDS + 1)), np.full(BINS + 1, 0.5))
    if moments[0] is None:
        return model
    model.mean = np.array(moments[:STATISTICS], dtype=float)
    model.scale = np.maximum(np.array(moments[STATISTICS:], dtype=float), 1e-6)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for b in batches:
            z, fold = model.features(_matrix(b["statistics"])), b["fold"].to_numpy()
            both = np.hstack([z, b["label"].to_numpy()[:, None]])
            for k in range(FOLDS):
                sums[k] += z[fold == k].T @ both[fold == k]
        part = TaskContext.get().partitionId()
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([sums.tobytes()], pa.binary())], names=["part", "sums"])

    parts = max(TASKS, -(-rows.count() // TASK_ROWS))
    sums = add_in_rounds(rows.repartition(parts).mapInArrow(add_up, "part int, sums binary"), parts).reshape(FOLDS, size, size + 1)
    total = sums.sum(axis=0)
    for k in range(FOLDS + 1):
        left = total - sums[k] if k < FOLDS else total
        ridge = np.eye(size) * max(1e-4 * left[-1, size - 1], 1e-6)
        ridge[-1, -1] = 1e-9
        model.weights[:, k] = np.linalg.solve(left[:, :size] + ridge, left[:, size])

    @F.arrow_udf("int")
    def raw_bin(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        raw = model.raw(_matrix(statistics))
        return pa.array(np.rint(raw[np.arange(len(raw)), fold.to_numpy()] * BINS).astype(np.int32))

    binned = sorted(rows.groupBy(raw_bin("statistics", "fold").alias("bin"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).collect())
    model.levels = isotonic_levels(*np.array(binned, dtype=float).T)
    return model


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Calibrated probability that a document is good, from its ``text_statistics``."""
    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(values)))

    return score(statistics)


def held_out(id_col: str = "doc_id", folds: int = FOLDS + 1) -> Column:
    """The part of an id in 0 to 4, by hash; part 0 is never learnt from.  A null id is in part 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)), F.lit(0)).cast("int")


def train_on_documents(statistics: DataFrame, labels: DataFrame, label: str = "quality",
                       id_col: str = "doc_id") -> QualityModel:
    """Fit on the labelled documents outside part 0 (see ``held_out``).

    ``statistics`` has the id and ``statistics``; of several labels for one id, the greatest counts.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label).alias("label"))
    return fit_quality(statistics.withColumn("fold", held_out(id_col) - 1).where("fold >= 0").join(known, id_col))
