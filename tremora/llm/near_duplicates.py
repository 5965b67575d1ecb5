"""Near-duplicate documents by a chosen-path similarity join.

Documents are branched down several independent trees: a node picks one or two positions of
the minwise sketch, and documents that agree there go on together. Small nodes are compared
exhaustively by sketch, large ones branch again. That yields clusters which hold every link
that any tree has found; inside them links are confirmed on the full shingle sets.

Members of a large group of near copies would stay together in every tree. They are brought
together once, before: a large node that holds hardly anything else needs no branching.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators.components import components
from tremora.llm.words import WordHasher, mixed, window_hashes
from tremora.sources.tables import read_table
from tremora.workspace import stored

#: Positions of a sketch, independent trees, levels of branching, and members of a small node.
POSITIONS, TREES, LEVELS, SMALL = 64, 14, 5, 512
#: Sketches of documents with a similarity of 0.8 agree in fewer positions than this once in 100,000 times.
LEAST_AGREEMENT = 36
#: Positions by which large groups of near copies are found before the trees.
GROUPING = 4
#: Documents whose full sets meet in one task.
CLUSTER_BLOCK = 1000

_SALTS = mixed(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None, size: int, hasher: WordHasher) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, letters A to Z in lower case; a shorter
    text is one run."""
    words = hasher.hashes((text or "").encode().lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def sketch(found: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each of ``POSITIONS`` scramblings."""
    smallest = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 2048):
        part = found[start : start + 2048, None] * _SALTS
        smallest = np.minimum(smallest, (part ^ (part >> np.uint64(29))).min(axis=0))
    return (mixed(smallest) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(docs: DataFrame, text: str, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (a digest of the set) and ``sketch``."""
    schema = "doc_id long, n_shingles long, same binary, sketch array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, digests, rows = [], [], []
            for value in batch.column(1):
                found = shingles(value.as_py(), size, hasher)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                rows.append(sketch(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(rows, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "same", "sketch"])

    return docs.select("doc_id", F.col(text)).mapInArrow(run, schema)


def _branch(nodes: DataFrame) -> DataFrame:
    """The children of (``node``, ``id``, ``home``, ``sketch``): a node picks one position of the sketch,
    one in four picks two, which makes up for the links of similarity 0.8 lost at each level."""
    pick = lambda salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(POSITIONS)).cast("int")
    child = lambda position: F.xxhash64("node", position, F.element_at("sketch", position + 1))
    second = F.when(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(4)) == 0, child(pick(2)))
    return nodes.select(F.explode(F.array_distinct(F.array_compact(F.array(child(pick(1)), second)))).alias("node"), "id", "home")


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, which come one after another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if held and held[0].column(0)[0] != batch.column(0)[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _spanning(ids: np.ndarray, sketches: np.ndarray, linked, group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all rows which ``linked(i, others)`` connects. Only rows with similar
    sketches are asked about, and only while they are not connected yet; ``group`` tells which
    ones are from the start."""
    group, links = np.arange(len(ids)) if group is None else group.copy(), []
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        if not len(others):
            continue
        others = others[(sketches[others] == sketches[i]).sum(axis=1) >= LEAST_AGREEMENT]
        for j in others.tolist():
            if group[i] != group[j] and linked(i, j):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _with_homes(sets: DataFrame) -> DataFrame:
    """``sets`` with ``home``, an id that most members of a large group of near copies have in common.

    Sets that agree in one of a few positions with more than ``SMALL`` others are compared with
    the smallest id among those. Sets that are not similar to it have no home.
    """
    places = sets.select("id", F.posexplode(F.slice("sketch", 1, GROUPING)).alias("position", "value"))
    large = stored(places.groupBy("position", "value").agg(F.count("*").alias("n"), F.min("id").alias("low")).where(F.col("n") > SMALL), "groups")
    if large.isEmpty():
        return sets.withColumn("home", F.lit(None).cast("long"))
    met = places.join(large, ["position", "value"]).groupBy(F.col("id").alias("member")).agg(F.max_by("low", F.struct("n", "low")).alias("low"))
    lowest = sets.join(large.select("low").distinct(), F.col("id") == F.col("low")).select("low", F.col("sketch").alias("first"))
    agreeing = F.size(F.filter(F.zip_with("sketch", "first", lambda a, b: a == b), lambda same: same))
    near = (sets.join(met, F.col("id") == F.col("member")).select("id", "sketch", "low").join(lowest, "low")
            .where(agreeing >= LEAST_AGREEMENT).select(F.col("low").alias("a"), F.col("id").alias("b")))
    homes = components(near).select(F.col("id").alias("member"), F.col("component").alias("home"))
    return stored(sets.join(homes, F.col("id") == F.col("member"), "left").drop("member"), "homes")


def _roots(sets: DataFrame) -> DataFrame:
    """Every set at the root of each tree."""
    trees = F.transform(F.sequence(F.lit(1), F.lit(TREES)), lambda t: F.xxhash64(t))
    return sets.select(F.explode(trees).alias("node"), "id", "home", "sketch")


def _cluster_links(sets: DataFrame) -> DataFrame:
    """Links that join all documents which any tree brings together and whose sketches are similar.

    A node whose members have one home is left out. If a large one holds up to ``SMALL`` others,
    they join the cluster of that home, to be compared with it in full; then the node ends there too.
    """
    links = [sets.where("home <> id").select(F.col("home").alias("a"), F.col("id").alias("b"))]
    nodes = _roots(sets)
    for level in range(1, LEVELS + 1):
        nodes = stored(_branch(nodes), "nodes")
        sizes = nodes.groupBy(F.col("node").alias("of")).agg(
            F.count("*").alias("n"), F.min("id").alias("low"), F.count_if(F.col("home").isNull()).alias("others"),
            F.when(F.min("home") == F.max("home"), F.min("home")).alias("around")).where("n > 1 AND (around IS NULL OR others > 0)")
        covered = (F.col("n") > SMALL) & F.col("around").isNotNull() & (F.col("others") <= SMALL)
        shared = stored(nodes.join(sizes.withColumn("covered", covered), F.col("node") == F.col("of")).where("NOT covered OR home IS NULL")
                        .select("node", "id", "n", "low", "around", "covered"), "shared")
        links.append(shared.where("covered").select(F.col("around").alias("a"), F.col("id").alias("b")))
        small = (shared.where(F.col("n") <= SMALL).groupBy("node").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                 .select("ids").distinct().select(F.xxhash64("ids").alias("node"), F.explode("ids").alias("member")))
        links.append(_compared(small.join(sets.select("id", "sketch"), F.col("member") == F.col("id")).select("node", "id", "sketch")))
        large = shared.where((F.col("n") > SMALL) & ~F.col("covered"))
        if large.isEmpty():
            break
        if level == LEVELS:  # agreement all the way down: one cluster
            links.append(large.select(F.col("low").alias("a"), F.col("id").alias("b")))
        nodes = large.select("node", F.col("id").alias("member")).join(sets, F.col("member") == F.col("id")).select("node", "id", "home", "sketch")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def _compared(members: DataFrame) -> DataFrame:
    """Links between similar sketches within each ``node`` of ``members`` (``node``, ``id``, ``sketch``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_group(batches):
            sketches = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, POSITIONS)
            pairs = _spanning(table["id"].to_numpy(), sketches, lambda i, j: True)
            if pairs:
                yield _links(pairs)

    return members.repartition("node").sortWithinPartitions("node").mapInArrow(run, "a long, b long")


def _confirmed(clusters: DataFrame, docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Links of the required similarity that connect all documents of each cluster which such links connect.

    Clusters of up to ``CLUSTER_BLOCK`` documents are compared in one task. Larger ones are dealt
    into blocks, each of which also gets the cluster's first document. What that leaves apart
    from the largest class then meets every block of the cluster.
    """
    texts = docs.select("doc_id", F.col(text).alias("text")).dropDuplicates(["doc_id"])
    blocks = clusters.groupBy(F.col("component").alias("of")).agg(F.ceil(F.count("*") / CLUSTER_BLOCK).cast("int").alias("blocks"))
    placed = stored(clusters.join(blocks, F.col("component") == F.col("of")).select(
        "component", "id", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")), "placed")
    visits = F.when(F.col("id") == F.col("component"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    met = placed.select("component", F.explode(visits).alias("block"), "id")
    found = stored(_linked(met.select(F.xxhash64("component", "block").alias("meeting"), F.col("id").alias("member"), F.col("id").alias("class")),
                           texts, size, percent), "links")

    parted = placed.where("blocks > 1")
    if parted.isEmpty():
        return found
    labels = components(found).select(F.col("id").alias("member"), F.col("component").alias("label"))
    classes = stored(parted.join(labels, F.col("id") == F.col("member"), "left").select(
        "component", "id", "blocks", "block", F.coalesce("label", "id").alias("class")), "classes")
    sizes = classes.groupBy("component", "class").agg(F.count("*").alias("n"))
    most = sizes.groupBy(F.col("component").alias("of")).agg(
        F.max_by("class", F.struct("n", "class")).alias("main"), F.ceil((F.sum("n") - F.max("n")) / CLUSTER_BLOCK).cast("int").alias("groups"))
    rows = classes.join(most.where("groups > 0"), F.col("component") == F.col("of"))
    members = rows.select("component", "block", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "id", "class")
    apart = rows.where("class <> main").select(
        "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("id"), F.col("groups")).cast("int").alias("group"), "id", "class")
    again = members.union(apart).distinct().select(
        F.xxhash64("component", "block", "group").alias("meeting"), F.col("id").alias("member"), "class")
    return found.union(_linked(again, texts, size, percent))


def _linked(met: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents of different classes within each meeting of ``met`` (``meeting``, ``member``, ``class``)."""
    rows = met.join(texts, F.col("member") == F.col("doc_id")).select("meeting", "member", "class", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(100_000)
        for table in _by_group(batches):
            sets = [shingles(t.as_py(), size, hasher) for t in table["text"]]

            def linked(i: int, j: int) -> bool:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                return 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)

            pairs = _spanning(table["member"].to_numpy(), np.array([sketch(s) for s in sets]), linked, table["class"].to_numpy())
            if pairs:
                yield _links(pairs)

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``size``-word shingles share at least ``percent`` in
    100 of what either holds; ``component_id`` is the smallest id reachable over links, and
    that document is the one kept. Texts without words, null ones included, are linked with
    nothing. Documents without id are kept and have no component. Rows that repeat an id
    share its component.

    Equal sets are collapsed first, so copies cost one row each. A link of similarity 0.8 is
    missed by all trees with a probability below one in 1,000, also where its documents stay in
    large nodes down to the last level; stronger links are missed far more rarely.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    found = stored(_sketches(docs, text, size), "sketches")
    sets = stored(found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "sets")
    clusters = stored(components(_cluster_links(_with_homes(sets))), "clusters")
    labels = components(_confirmed(clusters, known, text, size, percent)).withColumnRenamed("id", "member")
    classes = sets.join(labels, F.col("id") == F.col("member"), "left").select(
        F.col("same").alias("set"), F.coalesce("component", "id").alias("class"))
    component = F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("doc_id"))
    return (
        found.select("doc_id", "n_shingles", "same").join(classes, F.col("same") == F.col("set"), "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents by shingles of four words."""
    return near_duplicates(read_table(spark, root, "documents"), size=4)
