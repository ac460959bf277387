"""Short codes for vectors: each part of a vector becomes the number of a similar part.

The codebooks are fitted to all vectors by k-means in whole numbers, so the result does not
depend on how the rows are spread.  Comparing every part with every entry in each round
would waste most of the work: few parts change their entry after the first rounds.  Each
part therefore keeps its closest entries with a lower bound of the distance to each, and
one bound for all the rest.  When the entries move, the bounds shrink by as much, and only
entries whose bound no longer excludes them are compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.tables import staged
from staffwise.sources.feeds import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# Closest entries that a part keeps bounds for: at first, and at least.
KEPT, LEAST_KEPT = 12, 4
# Share of parts whose questions the kept entries should settle in the next round.
SETTLED = 0.9
ROWS = 2048

STATE = ("vec_id bigint, label {label}, whole array<int>, code array<smallint>, "
         "near array<smallint>, low array<int>, rest array<int>, asked array<smallint>, "
         "error bigint")


# Stands for no further entries, and for bounds that don't fit 32 bits.
FAR = np.iinfo(np.int32).max


def _lower(distance: np.ndarray) -> np.ndarray:
    """A whole number that is never above the distance; such bounds take little room."""
    return np.clip(np.floor(distance * (1 - 1e-9)), 0, FAR).astype(np.int32)


def _exact(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points - entries) ** 2).sum(axis=-1)


def compare_all(points: np.ndarray, book: np.ndarray, kept: int) -> tuple[np.ndarray, ...]:
    """The nearest entry to each point, the ``kept`` next ones, their bounds and that of the rest.

    Distances are computed in floating point; where two could be equal, whole numbers
    decide, and of equally near entries the first wins.
    """
    wide, entries = points.astype(np.float64), book.astype(np.float64)
    norms = (wide ** 2).sum(axis=1)[:, None] + (entries ** 2).sum(axis=1)
    squares = np.maximum(norms - 2 * wide @ entries.T, 0)
    take = min(kept + 2, len(book))
    order = np.argpartition(squares, take - 1, axis=1)[:, :take]
    found = np.take_along_axis(squares, order, axis=1)
    place = np.argsort(found, axis=1, kind="stable")
    order, found = (np.take_along_axis(x, place, axis=1) for x in (order, found))
    code, slack = order[:, 0].copy(), norms.max(axis=1) * 1e-13 + 0.5
    if take > 1:
        for row in np.flatnonzero(found[:, 1] - found[:, 0] <= 2 * slack):
            code[row] = _exact(points[row], book).argmin()
    others = np.argsort(order == code[:, None], axis=1, kind="stable")
    order, found = (np.take_along_axis(x, others, axis=1)[:, :-1] for x in (order, found))
    bounds = _lower(np.sqrt(np.maximum(found - slack[:, None], 0)))
    rest = bounds[:, kept] if take - 1 > kept else np.full(len(points), FAR, np.int32)
    return code, order[:, :kept], bounds[:, :kept], rest


def compare_some(points: np.ndarray, book: np.ndarray, moved: np.ndarray, kept: int,
                 code: np.ndarray, near: np.ndarray, low: np.ndarray,
                 rest: np.ndarray) -> tuple[np.ndarray, ...]:
    """As ``compare_all``, from the state before the entries moved by ``moved``.

    The last array says how many kept entries each point had to be compared with; one more
    than there are means that the rest came into question too.
    """
    own = np.sqrt(_exact(points, book[code])) * (1 + 1e-9)
    low = low - moved[near] * (1 + 1e-9)
    rest = rest - moved.max() * (1 + 1e-9)
    # Each bound also holds for all entries after it; those no longer kept join the rest.
    ordered = np.minimum.accumulate(np.column_stack((low, rest))[:, ::-1], axis=1)[:, ::-1]
    ordered = _lower(ordered)
    kept = min(kept, near.shape[1])
    near, low, rest = near[:, :kept].copy(), ordered[:, :kept].copy(), ordered[:, kept].copy()
    code, asked = code.copy(), (low <= own[:, None]).sum(axis=1)
    asked[rest <= own] = kept + 1
    some = np.flatnonzero((asked > 0) & (asked <= kept))
    if len(some):
        among = asked[some].max()
        pool = np.sort(np.column_stack((code[some], near[some, :among])), axis=1)
        squares = _exact(points[some, None], book[pool])
        place = np.argsort(squares, axis=1, kind="stable")
        pool, squares = (np.take_along_axis(x, place, axis=1) for x in (pool, squares))
        code[some] = pool[:, 0]
        near[some, :among], low[some, :among] = pool[:, 1:], _lower(np.sqrt(squares[:, 1:]))
    every = np.flatnonzero(asked > kept)
    if len(every):
        code[every], near[every], low[every], rest[every] = compare_all(points[every], book, kept)
    return code, near, low, rest, asked


def _numbers(batch: pa.RecordBatch, name: str, parts: int) -> np.ndarray:
    """A column of equally long lists as [row, part, position]."""
    flat = batch[name].flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(batch), parts, -1)


def _assign(books: np.ndarray, moved: np.ndarray | None, kept: int):
    """One round: gives each part its nearest entry and renews its bounds."""
    parts = len(books)

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = _numbers(batch, "whole", parts).astype(np.int64)
        found = []
        for part, book in enumerate(books):
            if moved is None:
                new = compare_all(points[:, part], book, kept)
                new += (np.full(len(batch), new[1].shape[1] + 1),)
            else:
                code, near, low, rest = (_numbers(batch, c, parts)[:, part]
                                         for c in ("code", "near", "low", "rest"))
                new = compare_some(points[:, part], book, moved[part], kept,
                                   code[:, 0].astype(np.int64), near.astype(np.int64), low, rest[:, 0])
            found.append(new)
        code, near, low, rest, asked = (np.stack(x, axis=1) for x in zip(*found))
        error = sum(_exact(points[:, part], book[code[:, part]]) for part, book in enumerate(books))
        lists = {"code": (code, pa.int16()), "near": (near, pa.int16()), "low": (low, pa.int32()),
                 "rest": (rest, pa.int32()), "asked": (asked, pa.int16())}
        made = {}
        for name, (values, kind) in lists.items():
            wide = values.reshape(len(batch), -1)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * wide.shape[1]
            made[name] = pa.ListArray.from_arrays(ends, pa.array(wide.ravel()).cast(kind))
        return pa.RecordBatch.from_pydict(
            {c: batch[c] for c in ("vec_id", "label", "whole")} | made | {"error": error})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield compare(batch.slice(at, ROWS))

    return run


def _sums(parts: int, entries: int):
    """Per task, the count and the sum of the parts at each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not len(batch):
                continue
            points = _numbers(batch, "whole", parts)
            code = _numbers(batch, "code", parts)[..., 0]
            # The last place counts the parts.
            points = np.concatenate((points, np.ones((len(batch), parts, 1), points.dtype)), axis=2)
            if total is None:
                total = np.zeros((parts, points.shape[2], entries), np.int64)
            for part in range(parts):
                for place in range(points.shape[2]):
                    total[part, place] += np.bincount(
                        code[:, part], points[:, part, place], entries).astype(np.int64)
        if total is not None:
            part, place, entry = (x.ravel() for x in np.indices(total.shape))
            yield pa.RecordBatch.from_pydict(
                {"part": part, "place": place, "entry": entry, "total": total.ravel()})

    return run


def _moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; unused entries stay."""
    sums = (state.select("whole", "code")
            .mapInArrow(_sums(*books.shape[:2]), "part bigint, place bigint, entry bigint, total bigint")
            .groupBy("part", "place", "entry").agg(F.sum("total").alias("total")).toPandas())
    total = np.zeros((len(books), books.shape[2] + 1, books.shape[1]), np.int64)
    total[sums["part"], sums["place"], sums["entry"]] = sums["total"]
    count = total[:, -1:]
    means = (total[:, :-1] // np.maximum(count, 1)).transpose(0, 2, 1)
    return np.where(count.transpose(0, 2, 1) > 0, means, books)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, label, code, error, codebooks_sha256) for each vector that can be coded.

    Components count as whole 1024ths, rounded down, and vectors are cut into ``parts``
    equal parts.  ``code`` names the nearest entry of each part's codebook by two hex
    digits, so there are at most 256 ``entries``; ``error`` is the squared distance to them.
    The codebooks start as the parts of the vectors with the smallest vec_id and are fitted
    in ``rounds`` rounds; of equally near entries the first wins.

    Left out are vectors that are null or empty or hold a null or non-finite component, and
    those whose length differs from that of the smallest vec_id or can't be cut.  Components
    beyond 131,072 count as that.  Repeated rows stay and count each time; a null vec_id
    comes last.  Fewer vectors than ``entries`` give smaller codebooks.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    size = F.size("embedding")
    points = (vectors.filter(usable & (size > 0) & (size % parts == 0))
              .select("vec_id", "label", whole.alias("whole")))
    seeds = points.orderBy(F.asc_nulls_last("vec_id"), "whole")
    first = seeds.select(F.size("whole")).first()
    length = first[0] if first else parts
    points = points.filter(F.size("whole") == length)
    start = [row.whole for row in seeds.filter(F.size("whole") == length)
             .select("vec_id", "whole").limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, length // parts).transpose(1, 0, 2)

    schema = STATE.format(label=vectors.schema["label"].dataType.simpleString())
    state, moved, kept = points, None, KEPT
    for number in range(rounds + 1 if start else 0):
        state = state.mapInArrow(_assign(books, moved, kept), schema)
        if number == rounds:
            state = staged(state.select("vec_id", "label", "code", "error"), "vector-codes")
            break
        state = staged(state, "vector-bounds")
        new = _moved_entries(state, books)
        moved, books = np.sqrt(((new - books) ** 2).sum(axis=2)), new
        if number:
            needed = state.select(F.explode("asked").alias("n")).agg(
                F.percentile_approx("n", SETTLED)).first()[0]
            kept = min(kept, max(LEAST_KEPT, needed or 0))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    if not start:
        state = vectors.sparkSession.createDataFrame([], schema)
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return state.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error",
                        F.lit(digest).alias("codebooks_sha256"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error, and the summed error of its label."""
    coded = vector_codes(read_table(spark, root, "embeddings"))
    # A table of its own, so that Spark can split the rows of a very common label.
    errors = staged(coded.groupBy(F.col("label").alias("_label"))
                    .agg(F.sum("error").alias("label_error")), "label-errors")
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))
