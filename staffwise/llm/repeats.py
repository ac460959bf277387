"""Removing passages that occur earlier in the corpus.

A byte goes when it lies in a string of at least 100 bytes that also starts earlier, in a
document with a smaller doc_id or earlier in the same one.  No machine can hold the suffix
array of a whole corpus, so it is cut by content.  Every 100-byte string belongs to its
anchor, the piece inside it with the smallest hash; equal strings have equal anchors, and
the strings that begin next to each other mostly share one.  Such a segment is compared as
a whole first: all but its first occurrence are copies.  Only where the same anchor stands
in different surroundings, at the edges of copied passages, do suffixes have to be sorted:
the segments of an anchor come together in one task, which builds their suffix array and
finds earlier matches among the previous and next smaller positions in suffix order.  An
anchor with very many segments, such as that of a common phrase, is split further: each of
its strings is compared on its own, wherever its hash sends it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.tables import staged
from staffwise.sources.feeds import read_table

MIN_BYTES = 100
ANCHOR_BYTES = 32
# Text bytes that are hashed, or whose suffixes are sorted, at once.
BLOCK = 1 << 19
# Segments of one anchor whose suffixes are sorted together; each covers at most 168 bytes.
MOST_SEGMENTS = 1024
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * FACTOR


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position, built from halves."""
    part, width = _mix(data.astype(np.uint64) + np.uint64(1)), 1
    out, done = np.zeros(len(data), np.uint64), 0
    while True:
        if size & width:
            out = _mix(out[:max(0, len(part) - done)]) + part[done:]
            done += width
        if done == size:
            return _mix(out[:max(0, len(data) - size + 1)])
        part, width = _mix(part[:-width]) + part[width:], width * 2


def leftmost_smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Where the smallest of each ``size`` consecutive values stands, the first if equal."""
    place, width = np.arange(len(values)), 1
    while width < size:
        step = min(width, size - width)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        width += step
    return place


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, length, anchor, content) of the segments of texts joined to ``data``.

    ``ends`` has for each position where its text ends.  ``length`` counts the strings
    that begin in the segment; ``content`` is a hash of all bytes they cover.
    """
    whole = window_hashes(data, MIN_BYTES)
    pieces = window_hashes(data, ANCHOR_BYTES)
    anchor = leftmost_smallest(pieces, MIN_BYTES - ANCHOR_BYTES + 1)[:len(whole)]
    anchor = np.where(np.arange(len(whole)) + MIN_BYTES <= ends[:len(whole)], anchor, -1)
    start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    length = np.diff(np.concatenate((start, [len(whole)])))
    inside = anchor[start] >= 0
    start, length = start[inside], length[inside]
    content = (_mix(_mix(whole[start]) + whole[start + length - 1])
               + _mix(length.astype(np.uint64)))
    return start, length, pieces[anchor[start]], content


def _later(keys: tuple[np.ndarray, ...], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether something with the same keys stands earlier, by ``doc`` and ``start``."""
    order = np.lexsort((start, doc, *keys))
    new = np.concatenate(([True], np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)))
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return (doc != doc[first]) | (start != start[first])


def _own_key(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A key that keeps what needs no comparison out of the task of its anchor."""
    return _mix(_mix(doc.astype(np.uint64)) + start.astype(np.uint64))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in groups of bounded size, as (doc_id, offset, bytes); longer texts are cut
    into parts that overlap, so that each string of 100 bytes lies in one part."""
    group, size = [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            data = (text.as_py() or "").encode()
            for at in range(0, len(data) - MIN_BYTES + 1, BLOCK):
                part = data[at:at + BLOCK + MIN_BYTES - 1]
                group.append((doc, at, part))
                size += len(part)
                if size >= BLOCK:
                    yield group
                    group, size = [], 0
    if group:
        yield group


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of each document.  Copies within a block are marked here, so that a
    passage in very many documents sends one row per block to its anchor's task."""
    for group in _blocks(batches):
        docs, offsets, texts = zip(*group)
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        start, length, anchor, content = segments(
            np.frombuffer(b"".join(texts), np.uint8), np.repeat(ends, sizes))
        text = np.searchsorted(ends, start, side="right")
        doc = np.array(docs, np.int64)[text]
        start = start - (ends - sizes)[text] + np.array(offsets)[text]
        copy = _later((content, anchor), doc, start)
        anchor = np.where(copy, _own_key(doc, start), anchor)
        yield pa.RecordBatch.from_pydict({
            "doc_id": doc, "start": start.astype(np.int32), "length": length.astype(np.int32),
            "anchor": anchor.view(np.int64), "content": content.view(np.int64), "copy": copy})


def _strings(contexts: list[bytes], first: np.ndarray) -> tuple[np.ndarray, ...]:
    """(context, place, start) of each 100-byte string of the contexts, which begin at
    ``first`` in their texts; ``place`` is its place in the joined contexts."""
    sizes = np.array([len(c) for c in contexts])
    counts = sizes - MIN_BYTES + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, (np.cumsum(sizes) - sizes)[row] + inside, first[row] + inside


def _runs(row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of strings that begin next to each other start, and their lengths."""
    new = np.flatnonzero(np.concatenate((
        [True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)))[:len(row)])
    return new, np.diff(np.concatenate((new, [len(row)]))).astype(np.int32)


EDGE = pa.schema([("anchor", pa.int64()), ("string", pa.int64()), ("doc_id", pa.int64()),
                  ("start", pa.int32()), ("copied", pa.int32()), ("context", pa.binary())])


def _string_rows(anchor: list[int], doc: list[int], first: list[int],
                 contexts: list[bytes]) -> pa.RecordBatch:
    """The single strings of segments.  Only the first of equal ones has to be compared with
    other blocks; the rest are copies, ``copied`` strings from ``start``."""
    row, place, start = _strings(contexts, np.array(first, np.int64))
    string = window_hashes(np.frombuffer(b"".join(contexts), np.uint8), MIN_BYTES)[place]
    string, key, docs = string.view(np.int64), np.array(anchor)[row], np.array(doc)[row]
    copy = _later((string, key), docs, start)
    new, copied = _runs(row[copy], start[copy])
    place = np.concatenate((np.flatnonzero(~copy), np.flatnonzero(copy)[new]))
    copied = np.concatenate((np.zeros((~copy).sum(), np.int32), copied))
    key, string, docs, start = (a[place] for a in (key, string, docs, start))
    key = np.where(copied > 0, _own_key(docs, start).view(np.int64), key)
    return pa.RecordBatch.from_arrays(
        [pa.array(a) for a in (key, string, docs, start.astype(np.int32), copied)]
        + [pa.nulls(len(key), pa.binary())], schema=EDGE)


def _edge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the strings of each listed segment cover or, for ``crowded`` anchors,
    the hashes of the strings."""
    def whole(anchor, doc, first, contexts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.nulls(len(anchor), pa.int64()), pa.array(doc, pa.int64()),
             pa.array(first, pa.int32()), pa.array([0] * len(anchor), pa.int32()),
             pa.array(contexts, pa.binary())], schema=EDGE)

    held, sizes = {whole: [], _string_rows: []}, {whole: 0, _string_rows: 0}
    for batch in batches:
        for doc, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["wanted"]):
            data, values = text.as_py().encode(), wanted.values
            for anchor, start, length, crowded in zip(*(
                    values.field(c).to_pylist() for c in ("anchor", "start", "length", "crowded"))):
                kind = _string_rows if crowded else whole
                context = data[start:start + length + MIN_BYTES - 1]
                held[kind].append((anchor, doc, start, context))
                sizes[kind] += len(context)
                if sizes[kind] >= BLOCK:
                    yield kind(*map(list, zip(*held[kind])))
                    held[kind], sizes[kind] = [], 0
    for kind, rows in held.items():
        if rows:
            yield kind(*map(list, zip(*rows)))


def _previous_smaller(order: np.ndarray) -> np.ndarray:
    """For each place, the nearest place before it with a smaller value, or -1."""
    found = np.arange(-1, len(order) - 1)
    open_ = np.arange(len(order))
    while len(open_):
        open_ = open_[found[open_] >= 0]
        open_ = open_[order[found[open_]] >= order[open_]]
        found[open_] = found[found[open_]]
    return found


def earlier_matches(data: np.ndarray, starts: np.ndarray, order: np.ndarray,
                    size: int = MIN_BYTES) -> np.ndarray:
    """Whether the ``size`` bytes at each start also stand at a start of smaller ``order``.

    The suffixes are ranked by prefixes of doubling length.  In suffix order, the longest
    earlier match of a suffix is the nearest suffix of smaller order on either side.
    """
    padded = np.concatenate((data, np.zeros(2 * size, np.uint8)))
    rank, width = padded.astype(np.uint64), 1
    while width < 8:
        rank = (rank[:-width] << np.uint64(8 * width)) | rank[width:]
        width *= 2
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while width * 2 <= size:
        rank = np.unique((rank[:-width] << np.uint64(32)) | rank[width:],
                         return_inverse=True)[1].astype(np.uint64)
        width *= 2
    head, tail = rank[starts], rank[starts + size - width]
    suffixes = np.lexsort((tail, head))
    head, tail, placed = head[suffixes], tail[suffixes], order[suffixes]

    def matches(other: np.ndarray) -> np.ndarray:
        at = np.where(other < 0, 0, other)
        return (other >= 0) & (head[at] == head) & (tail[at] == tail)

    before = _previous_smaller(placed)
    after = len(placed) - 1 - _previous_smaller(placed[::-1])[::-1]
    after[after == len(placed)] = -1
    out = np.empty(len(starts), bool)
    out[suffixes] = matches(before) | matches(after)
    return out


def _match_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Earlier matches among the contexts of each anchor, and among equal single strings.
    Rows come sorted by anchor, string, doc_id and start."""
    def found(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        doc, first = rows["doc_id"].to_numpy(), rows["start"].to_numpy().astype(np.int64)
        contexts = rows["context"].to_pylist()
        row, place, start = _strings(contexts, first)
        places = np.lexsort((start, doc[row]))
        a, b = places[1:], places[:-1]
        order = np.empty(len(row), np.int64)
        order[places] = np.concatenate(
            ([0], np.cumsum((doc[row][a] != doc[row][b]) | (start[a] != start[b]))))
        match = earlier_matches(np.frombuffer(b"".join(contexts), np.uint8), place, order)
        row, start = row[match], start[match]
        new, length = _runs(row, start)
        return pa.RecordBatch.from_pydict({
            "doc_id": doc[row[new]], "start": start[new].astype(np.int32), "length": length})

    def equal(rows: pa.RecordBatch, last: list[np.ndarray]) -> tuple[pa.RecordBatch, list[np.ndarray]]:
        """Copies among single strings; ``last`` is the first of the string before them."""
        columns = [np.concatenate((a, rows[c].to_numpy())) for a, c in zip(
            last, ("anchor", "string", "doc_id", "start", "copied"))]
        anchor, string, doc, start, copied = columns
        copy = _later((string, anchor), doc, start) | (copied > 0)
        copy[:len(last[0])] = False
        first = np.flatnonzero((anchor == anchor[-1]) & (string == string[-1]))[:1]
        return pa.RecordBatch.from_pydict({
            "doc_id": doc[copy], "start": start[copy],
            "length": np.maximum(copied[copy], 1)}), [c[first] for c in columns]

    last = [np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32)]
    held, size = [], 0
    for batch in batches:
        single = pa.compute.is_null(batch["context"])
        if single.true_count:
            copies, last = equal(batch.filter(single), last)
            yield copies
            batch = batch.filter(pa.compute.invert(single))
        anchor = batch["anchor"].to_numpy()
        used = np.cumsum(pa.compute.binary_length(batch["context"]).to_numpy())
        if held and len(anchor) and size > BLOCK and held[-1]["anchor"][-1].as_py() != anchor[0]:
            yield found(held)
            held, size = [], 0
        begin = 0
        for cut in np.flatnonzero(anchor[1:] != anchor[:-1]) + 1:
            if size + used[cut - 1] - (used[begin - 1] if begin else 0) > BLOCK:
                yield found([*held, batch.slice(begin, cut - begin)])
                held, size, begin = [], 0, int(cut)
        if begin < len(anchor):
            held.append(batch.slice(begin))
            size += used[-1] - (used[begin - 1] if begin else 0)
    if held:
        yield found(held)


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the bytes that its copied strings cover."""
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, copies in zip(batch["text"], batch["copies"]):
            data = (text.as_py() or "").encode()
            left, at, runs = [], 0, 0
            if copies.is_valid:
                start = copies.values.field("start").to_numpy()
                end = start + copies.values.field("length").to_numpy() + MIN_BYTES - 1
                order = np.argsort(start, kind="stable")
                for a, b in zip(start[order].tolist(), end[order].tolist()):
                    if a > at or not runs:
                        left.append(data[at:a])
                        runs += 1
                    at = max(at, b)
            left.append(data[at:])
            kept.append(b"".join(left))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            spans.append(runs)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
            "kept": pa.array(kept, pa.binary())})


def marked_segments(texts: DataFrame) -> DataFrame:
    """(doc_id, start, length, anchor, copy, crowded) of the segments that are copies or
    whose anchor has others too; a ``crowded`` anchor has too many to compare in one task."""
    known = texts.filter("doc_id IS NOT NULL AND octet_length(text) >= " + str(MIN_BYTES))
    found = known.mapInArrow(_segment_rows, "doc_id bigint, start int, length int, "
                                            "anchor bigint, content bigint, copy boolean")
    alike = Window.partitionBy("anchor")
    sorted_ = alike.orderBy("content", "doc_id", "start")
    before = F.lag(F.struct("content", "doc_id", "start")).over(sorted_)
    later = (before["content"] == F.col("content")) & (
        (before["doc_id"] != F.col("doc_id")) | (before["start"] != F.col("start")))
    return staged(
        found.withColumn("several", F.min("content").over(alike) != F.max("content").over(alike))
        .withColumn("crowded", F.count("*").over(alike) > MOST_SEGMENTS)
        .withColumn("copy", F.col("copy") | F.coalesce(later, F.lit(False)))
        .filter("copy OR several").drop("content", "several"), "segments")


def edge_strings(texts: DataFrame, marked: DataFrame) -> DataFrame:
    """What has to be compared within each (anchor, string): the contexts of an anchor's
    segments, without a string, or the equal strings of a crowded anchor."""
    edges = (marked.filter("NOT copy").groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.collect_list(F.struct("anchor", "start", "length", "crowded")).alias("wanted")))
    return (texts.join(edges, F.col("doc_id") == F.col("_doc"))
            .select("doc_id", "text", "wanted")
            .mapInArrow(_edge_rows, "anchor bigint, string bigint, doc_id bigint, start int, "
                                    "copied int, context binary"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each document.

    ``kept`` holds the bytes that are left, joined; a cut can fall inside a character.
    ``n_spans`` counts the removed runs.  Whether a string is a copy depends on the texts as
    they came, not on what is left of them.

    Null and empty texts have no bytes.  Rows without a doc_id have no place in the order:
    they stay whole, and nothing is a copy of them.  Rows that share a doc_id are one
    document and should have one text; they are no copies of each other.  Other columns are
    ignored.  Segments are compared by two 64-bit hashes, and so are the strings of anchors
    with more than 1,024 segments; other strings at edges are compared byte by byte.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    marked = marked_segments(texts)
    matches = (edge_strings(texts, marked).repartition("anchor", "string")
               .sortWithinPartitions("anchor", "string", "doc_id", "start")
               .mapInArrow(_match_rows, "doc_id bigint, start int, length int"))
    copies = (marked.filter("copy").select("doc_id", "start", "length").unionByName(matches)
              .groupBy(F.col("doc_id").alias("_doc"))
              .agg(F.collect_list(F.struct("start", "length")).alias("copies")))
    return (texts.join(copies, F.col("doc_id") == F.col("_doc"), "left")
            .select("doc_id", "text", "copies")
            .mapInArrow(_cut_rows, "doc_id bigint, n_bytes bigint, n_removed bigint, "
                                   "n_spans bigint, kept binary"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is new, and a digest of what is left of it."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
