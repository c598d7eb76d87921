"""Group near-duplicate documents by fast similarity sketches.

A document is its set of five-word shingles. A sketch has a fixed number of
coordinates. In each round, every shingle is hashed to one coordinate and a
value there, and a coordinate keeps its smallest value, earlier rounds first.
The second half of the rounds serves one coordinate each, so that all are
filled whatever the size of the set. Two sets agree in a coordinate with a
probability equal to their similarity, as closely concentrated as with
independent hashes. Bands of coordinates propose candidates. Those whose short
sketches, one byte of each coordinate, differ too much are passed over, and every
link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.graph import connected_components
from tidemill.operators.joins import marked_rows, possibly_in
from tidemill.sources.tables import read_source
from tidemill.workspace import store

SHINGLE = 5
#: Sets with a similarity of 0.8 share one of 30 bands of 4 coordinates with probability 1 - 1e-7.
BANDS, BAND_SIZE = 30, 4
COORDINATES = BANDS * BAND_SIZE
EMPTY = np.uint64(2**64 - 1)
#: Members of a bucket compared in one block, and elements counted at once there.
BLOCK = 500
COLUMNS = 4096


def _mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


SEEDS = _mixed(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word runs, A-Z in lower case.

    A text with one to four words has its whole sequence as the only element; one
    without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], dtype=np.uint64)
    size = min(SHINGLE, len(words))
    if not size:
        return hashes
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = _mixed(runs + hashes[i : len(words) - size + 1 + i])
    return np.unique(runs)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate; the rounds end once all coordinates are filled."""
    smallest = np.full(COORDINATES, EMPTY)
    at_once = max(1, 2048 // len(shingles))  # rounds after the last one needed change nothing
    for first in range(0, 2 * COORDINATES, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * COORDINATES))
        hashes = _mixed(shingles ^ SEEDS[rounds, None])
        coordinates = (hashes % np.uint64(COORDINATES)).astype(np.int64)
        direct = rounds >= COORDINATES
        coordinates[direct] = rounds[direct, None] - COORDINATES
        values = (rounds.astype(np.uint64)[:, None] << np.uint64(56)) | (_mixed(hashes) >> np.uint64(8))
        np.minimum.at(smallest, coordinates.ravel(), values.ravel())
        if smallest.max() != EMPTY:
            break
    return smallest


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_SIZE).T:
        keys = _mixed(keys + column)
    return keys.view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch.pop("text"):
            shingles = shingle_set(text)
            if len(shingles):
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), digest, band_keys(sketch(shingles))))
            else:
                rows.append((0, None, None))
        batch[["n_shingles", "set_key", "bands"]] = pd.DataFrame(rows, index=batch.index, columns=["n", "key", "bands"])
        yield batch


def least_equal(percent: int) -> int:
    """How many bytes of two short sketches are equal at least if the sets are similar enough.

    It lies 5.5 standard deviations below the mean at the threshold itself: there
    one pair in about ten million falls short, and fewer the more similar they are.
    """
    equal = percent / 100 + (1 - percent / 100) / 256
    return int(COORDINATES * equal - 5.5 * (COORDINATES * equal * (1 - equal)) ** 0.5)


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch.pop("text")]
        sketches = [sketch(shingles) for shingles in sets]
        batch["short"] = [coordinates.astype(np.uint8).view(np.int8) for coordinates in sketches]
        batch["bands"] = [band_keys(coordinates) for coordinates in sketches]
        batch["shingles"] = [shingles.view(np.int64) for shingles in sets]
        yield batch


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough; sets are fetched for likely pairs only."""
    beside = lambda rows, side, column: rows.join(sets.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    shorts = beside(beside(pairs, "a", "short"), "b", "short")
    equal = F.size(F.filter(F.zip_with("short_a", "short_b", lambda x, y: x == y), lambda same: same))
    likely = store(shorts.where(equal >= least_equal(percent)).select("a", "b"), "likely-pairs")
    firsts = possibly_in(sets.select("node", "shingles"), ["node"], likely.select("a"))  # few sets are the first of a pair
    both = (
        likely.join(firsts.withColumnsRenamed({"node": "a", "shingles": "set_a"}), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row.

    Documents are linked when their sets' similarity is at least ``percent``
    hundredths, and a component is named by its smallest ``doc_id``, whose
    document is kept. Documents with equal sets are one node from the start, so
    copies cost one row however many there are. Documents without words are
    components of their own. Rows without an id join groups but name none, and
    a group of such rows alone has a null ``component_id`` and is kept. Rows
    equal in id and text count as one document.
    """
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return _grouped(docs, percent).select("doc_id", "text_key", "n_shingles", "component_id", kept.alias("kept"))


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, first`` for every row.

    ``first`` holds the ``doc_id`` and ``text_key`` of one document of the
    component, also where ids are missing or repeated; it is null without words.
    """
    text_key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key"), "text")
    signatures = store(texts.mapInPandas(
        _signatures, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"
    ), "signatures")

    # one node per distinct set, from here on known by a short number, which is fixed once the table is written
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    nodes = store(
        signatures.where("n_shingles > 0").groupBy("set_key").agg(first, F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    in_band = Window.partitionBy("band")
    buckets = store(
        nodes.select("node", F.explode("bands").alias("band"))
        .select("*", F.min("node").over(in_band).alias("low"), F.max("node").over(in_band).alias("high"))
        .where("low != high"),
        "buckets",
    )

    # the full sets of all candidates
    document = ["id", "no_id", "text_key"]
    by_document = lambda doc_id: (F.coalesce(doc_id, F.lit(0)).alias("id"), doc_id.isNull().alias("no_id"))
    wanted = store(
        nodes.join(buckets.select("node").distinct(), "node")
        .select("node", *by_document(F.col("first.doc_id")), F.col("first.text_key").alias("text_key")),
        "candidates",
    )
    found = (
        possibly_in(texts.select(*by_document(F.col("doc_id")), "text_key", "text"), document, wanted.select(document))
        .join(wanted, document)
        .dropDuplicates([*document, "node"])  # rows equal in id and text; they are together since the join
    )
    sets = store(
        found.select("node", "text").mapInPandas(_shingles, "node long, short array<tinyint>, bands array<long>, shingles array<long>"),
        "candidate-sets",
    )

    # compare each bucket's members with its two ends, then those still apart with each other
    ends = buckets.select(F.explode(F.array("low", "high")).alias("a"), F.col("node").alias("b")).where("a != b")
    pairs = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = store(_confirmed(pairs, sets, percent), "confirmed-links")
    components = connected_components(links)
    more = store(_links_within(buckets, components, sets, percent), "confirmed-links")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    named = (
        nodes.select("set_key", "node", "first")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    of_set = named.drop("first").join(smallest, "component").select("set_key", "first")
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return signatures.join(of_set, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", component_id.alias("component_id"), "first"
    )


def _links_within(buckets: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between a bucket's inner members that are still in different components.

    Members are compared in blocks of ``BLOCK``, every block of a bucket with every
    other, inside the tasks: only links that join members leave a task, never all
    pairs. Short sketches come first; full sets follow for the members that they
    leave in question, and a pair that meets in several bands counts in the first.
    """
    in_band = Window.partitionBy("band")
    apart = (
        buckets.where("node != low and node != high")  # the ends have been compared with all members
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("least", F.min("component").over(in_band)).withColumn("most", F.max("component").over(in_band))
        .where("least != most")
        .withColumn("part", F.floor((F.row_number().over(in_band.orderBy("node")) - 1) / BLOCK).cast("int"))
        .withColumn("parts", F.max("part").over(in_band) + 1)
    )
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = apart.withColumn("other", every_part).select(
        "band", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "node", "component"
    )

    def likely(members: pd.DataFrame) -> pd.DataFrame:
        """The members that may be linked with one of another component, and meet it in no earlier band."""
        similar = likely_similar(np.stack(members.pop("short")), percent)
        similar &= _apart(members)
        keys = np.stack(members.pop("bands"))
        for earlier in keys[:, : int(np.argmax(keys[0] == members["band"].iloc[0]))].T:
            similar &= earlier[:, None] != earlier[None, :]
        return members[similar.any(axis=1)]

    def linked(members: pd.DataFrame) -> pd.DataFrame:
        similar = similar_sets(members["shingles"].to_list(), percent)
        similar &= _apart(members)
        keys = members["node"].to_numpy()
        return pd.DataFrame([(keys[i], keys[j]) for i, j in spanning_links(similar)], columns=["a", "b"])

    of_block = ["band", "one", "two"]
    shorts = blocks.join(sets.select("node", "short", "bands"), "node")
    hopeful = store(shorts.groupBy(*of_block).applyInPandas(likely, blocks.select(*of_block, "node", "component").schema), "likely-members")
    full = hopeful.join(possibly_in(sets.select("node", "shingles"), ["node"], hopeful.select("node")), "node")
    return full.groupBy(*of_block).applyInPandas(linked, "a long, b long").distinct()


def _apart(members: pd.DataFrame) -> np.ndarray:
    """Which members are in different components, as a square of booleans."""
    group = pd.factorize(members["component"])[0]
    return group[:, None] != group[None, :]


def likely_similar(shorts: np.ndarray, percent: int) -> np.ndarray:
    """Which of the short sketches agree in enough bytes, as a square of booleans."""
    equal = np.zeros((len(shorts), len(shorts)), dtype=np.uint8)
    for coordinate in shorts.T:
        equal += coordinate[:, None] == coordinate[None, :]
    return equal >= least_equal(percent)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar enough, as a square of booleans, from exact counts of common elements."""
    sizes = np.array([len(one) for one in sets])
    elements, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for first in range(0, int(shared.sum()), COLUMNS):
        begin, end = np.searchsorted(column, [first, first + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        holds[row[begin:end], column[begin:end] - first] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what ``linked`` connects, fewer than there are rows."""
    waiting = np.ones(len(linked), dtype=bool)
    for start in range(len(linked)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            i = reached.pop()
            found = np.flatnonzero(linked[i] & waiting)
            waiting[found] = False
            reached += found.tolist()
            yield from ((i, j) for j in found.tolist())


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; all columns stay.

    The one with the smallest id stays, also of rows equal in id and text, and
    any one where no row has an id. Texts without words are linked with nothing
    and all stay.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    groups = _grouped(docs, percent).where("n_shingles > 0").withColumn("kept", stays)
    others = store(
        groups.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .where("not kept or rows > 1"),
        "dropped",
    )
    doc_id, text_key = F.col("doc_id").cast("long"), F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    same = doc_id.eqNullSafe(F.col("of_doc")) & (text_key == F.col("of_text"))
    marked = marked_rows(docs, [doc_id, text_key], others.select("of_doc", "of_text"))
    possible = marked.where("marked").select("row.*")
    single = marked.where("not marked").select("row.*").union(possible.join(others, same, "left_anti"))
    repeated = others.where("kept")
    if repeated.isEmpty():
        return single
    return single.union(possible.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, linked from a similarity of 0.85."""
    return near_duplicate_groups(read_source(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
