"""Remove passages that repeat earlier text, keeping the first copy.

A byte goes when a string of ``LENGTH`` bytes around it also starts earlier: in
a document with a smaller id, or before in the same one. Strings of that length
are sorted by content, and equal ones in text order, so each later copy stands
beside an earlier one.

Strings are brought together by anchors. Of all runs of ``ANCHOR`` bytes in a
string of ``LENGTH`` bytes, the one with the smallest hash is the string's
anchor, so equal strings have equal anchors, and about one position in 35 is an
anchor. Only anchors that occur twice need their surroundings sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.sources.tables import read_source
from tidemill.workspace import store

LENGTH = 100
ANCHOR = 32
#: Strings whose anchors are looked for at once, and strings sorted at once.
SCAN = 1 << 20
SORT = 1 << 18
#: Anchors at more places than this have their strings dealt out one by one, by content.
MANY = 20_000


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _run_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position."""
    eight = np.empty(len(data) - 7, dtype=np.uint64)
    for shift in range(8):
        whole = (len(data) - shift) // 8
        eight[shift::8] = data[shift : shift + 8 * whole].view(np.uint64)
    hashes, width = _mixed(eight), 8
    while width < ANCHOR:
        hashes = _mixed(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])
        width *= 2
    return hashes


def anchors(data: bytes) -> np.ndarray:
    """Columns ``anchor, first, n``: runs of neighbouring strings with one anchor, by the position of the first."""
    reach = LENGTH - ANCHOR + 1
    found = []
    for offset in range(0, len(data) - LENGTH + 1, SCAN):
        hashes = _run_hashes(np.frombuffer(data[offset : offset + SCAN + LENGTH - 1], dtype=np.uint8))
        # the hash's upper bits with the position below them: the smallest is the leftmost smallest hash
        smallest = (hashes & ~np.uint64(2 * SCAN - 1)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        if width < reach:
            smallest = np.minimum(smallest[: width - reach], smallest[reach - width :])
        at = (smallest & np.uint64(2 * SCAN - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        found.append(np.stack([hashes[at[starts]].view(np.int64), starts + offset, np.diff(starts, append=len(at))]))
    return np.concatenate(found, axis=1)


def has_earlier_copy(strings: np.ndarray) -> np.ndarray:
    """For strings of ``LENGTH`` bytes in text order, whether each one also occurs before."""
    order = np.argsort(strings, kind="stable")
    ranked = strings[order]
    found = np.zeros(len(strings), dtype=bool)
    found[order[1:][ranked[1:] == ranked[:-1]]] = True
    return found


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [anchors(text.encode()) for text in batch.pop("text")]
        if found:
            rows = batch.iloc[np.repeat(np.arange(len(batch)), [one.shape[1] for one in found])]
            anchor, first, n = np.concatenate(found, axis=1)
            yield rows.assign(anchor=anchor, run=first * LENGTH + n)  # one number, as an anchor has fewer than LENGTH strings


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each shared anchor's strings; strings of very frequent anchors one by one, under their own hash."""
    for batch in batches:
        rows, of_document = [], []
        for number, text, anchor, run, places in batch[["text", "anchor", "run", "places"]].itertuples():
            data = text.encode()
            before = len(rows)
            first, n = np.divmod(run, LENGTH)
            for bucket, start, count, many in zip(anchor.tolist(), first.tolist(), n.tolist(), (places > MANY).tolist()):
                if many:
                    strings = [data[i : i + LENGTH] for i in range(start, start + count)]
                    hashes = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), signed=True) for s in strings]
                    rows += zip(hashes, range(start, start + count), strings)
                else:
                    rows.append((bucket, start, data[start : start + count + LENGTH - 1]))
            of_document.append(len(rows) - before)
        documents = batch[["place", "text_key"]].iloc[np.repeat(np.arange(len(batch)), of_document)].reset_index(drop=True)
        yield documents.join(pd.DataFrame(rows, columns=["bucket", "first", "bytes"]))


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated stretches from rows sorted by bucket and text order.

    Whole buckets are sorted together up to ``SORT`` strings. Of a bucket that goes
    on, the distinct strings so far are carried along, so each later string still
    meets its first copy.
    """
    waiting: list[pd.DataFrame] = []
    carried = np.empty(0, dtype=f"V{LENGTH}")
    carried_bucket = None

    def processed(rows: pd.DataFrame, going_on: int | None) -> pd.DataFrame:
        nonlocal carried, carried_bucket
        counts = np.fromiter(map(len, rows["bytes"]), dtype=np.int64) - LENGTH + 1
        row_of = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(row_of)) - np.repeat(np.cumsum(counts) - counts, counts)
        joined = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
        everywhere = np.lib.stride_tricks.sliding_window_view(joined, LENGTH)
        here = everywhere[np.arange(len(row_of)) + row_of * (LENGTH - 1)].view(f"V{LENGTH}").ravel()
        strings = np.concatenate([carried, here]).view(f"S{LENGTH}")
        buckets = rows["bucket"].to_numpy()[row_of]
        copied = has_earlier_copy(strings)
        new = copied[len(carried) :]
        first = rows["first"].to_numpy()[row_of] + within
        if going_on is None:
            carried = carried[:0]
        else:
            kept = np.concatenate([np.full(len(carried), carried_bucket == going_on), buckets == going_on]) & ~copied
            carried = strings[kept].view(f"V{LENGTH}")
        carried_bucket = going_on
        at = np.flatnonzero(new)
        begins = np.flatnonzero((np.diff(row_of[at], prepend=-1) != 0) | (np.diff(first[at], prepend=-2) != 1))
        ends = np.append(begins[1:], len(at)) - 1
        rows_hit = row_of[at[begins]] if len(at) else begins
        return pd.DataFrame({
            "place": rows["place"].to_numpy()[rows_hit], "text_key": rows["text_key"].to_numpy()[rows_hit],
            "start": first[at[begins]] if len(at) else begins, "end": first[at[ends]] + LENGTH if len(at) else begins,
        })

    waiting_strings = 0
    for batch in batches:
        for piece in np.array_split(np.arange(len(batch)), max(1, len(batch) // 2000)):
            rows = batch.iloc[piece]
            if not len(rows):
                continue
            waiting.append(rows)
            waiting_strings += int(rows["bytes"].map(len).sum()) - (LENGTH - 1) * len(rows)
            if waiting_strings >= SORT:
                yield processed(pd.concat(waiting, ignore_index=True), rows["bucket"].iloc[-1])
                waiting, waiting_strings = [], 0
    if waiting:
        yield processed(pd.concat(waiting, ignore_index=True), None)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, repeats in zip(batch.pop("text"), batch.pop("repeats")):
            data = text.encode()
            kept, spans, removed, at = [], 0, 0, 0
            stretches = sorted((r["start"], r["end"]) for r in repeats) if repeats is not None else []
            for start, end in stretches:
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                    removed += end - start
                    at = end
                elif end > at:
                    removed += end - at
                    at = end
            kept.append(data[at:])
            rows.append((len(data), removed, spans, b"".join(kept)))
        batch[["n_bytes", "n_removed", "n_spans", "kept_bytes"]] = pd.DataFrame(rows, index=batch.index)
        yield batch


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_bytes`` for every row.

    Strings are judged on the input, whatever else is removed. A null text is an
    empty one. Rows without an id come after all others. Later copies of a whole
    text are settled by its hash before anything else, so they cost nothing more.
    Rows equal in id and text are one document and are treated alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(place.alias("place"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    document = ["place", "text_key"]

    # later copies of whole texts
    lengths = store(texts.select(*document, F.octet_length("text").alias("n_bytes")).where(F.col("n_bytes") >= LENGTH), "text-lengths")
    copied = lengths.groupBy("text_key", "n_bytes").agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    copied = copied.where("first_place < last_place")
    copies = store(lengths.join(copied, ["text_key", "n_bytes"]).where("place > first_place").select(*document, "n_bytes").distinct(), "text-copies")

    # anchors that occur more than once
    first_copies = texts.where(F.octet_length("text") >= LENGTH).join(copies, document, "left_anti")
    found = first_copies.mapInPandas(_places, "place long, text_key long, anchor long, run long")
    shared = found.withColumn("places", F.count("*").over(Window.partitionBy("anchor"))).where("places > 1")
    per_document = store(
        shared.groupBy(*document).agg(F.collect_list(F.struct("anchor", "run", "places")).alias("anchors")), "shared-anchors"
    )

    # the strings around them in suffix order
    fields = [F.col(f"anchors.{field}").alias(field) for field in ("anchor", "run", "places")]
    around = texts.join(per_document, document).dropDuplicates(document).select(*document, "text", *fields).mapInPandas(
        _surroundings, "place long, text_key long, bucket long, first int, bytes binary"
    )
    in_order = around.repartition("bucket").sortWithinPartitions("bucket", "place", "text_key", "first")
    repeats = in_order.mapInPandas(_repeats, "place long, text_key long, start int, end int")

    whole = copies.select(*document, F.lit(0).alias("start"), F.col("n_bytes").alias("end"))
    removed = store(
        repeats.union(whole).groupBy(*document).agg(F.collect_list(F.struct("start", "end")).alias("repeats")), "repeats"
    )
    cut = texts.join(removed, document, "left").select("place", "text", "repeats").mapInPandas(
        _cut, "place long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    )
    doc_id = F.when(F.col("place") < (1 << 63) - 1, F.col("place"))
    return cut.select(doc_id.alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_bytes")


def remove_repeats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 100-byte passages that appear earlier."""
    return remove_repeats(read_source(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )
