"""Near-duplicate classes: an n-gram Jaccard join over a MinHash LSH forest.

Documents with the same set of word 5-grams form one text, which takes part once.
Each text gets one MinHash signature per tree; a tree is the trie of these signatures, and
the texts that share a prefix of one are a node of it.  Texts are first compared where whole
signatures agree.  The similarities found tell how many links longer prefixes miss, and
prefixes are shortened, for the pairs that have not met yet, until the target recall.

All members of a node are compared, on their whole 5-gram sets.  A pair that meets in
several trees is compared in the first of them only, and a node whose members were already
together in another one is left out.  Members of a large node are dealt to blocks, and
each pair of blocks is a task of its own that returns one row per linked text: its number
of links and the smallest text it is connected with there.  So no row is made per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.links import connected_classes
from meterlens.llm.words import mix, slices, split_words, windows
from meterlens.session import fresh_path

TREES = 20
DEPTH = 8
BLOCK_TEXTS = 2048
BLOCK_GRAMS = 4 << 20
CELLS = 4 << 20  # of a matrix of texts and n-grams


def meeting_chance(similarity: Column, length: int) -> Column:
    """How likely two texts of that similarity share a prefix of that length in some tree."""
    return 1 - F.pow(1 - F.pow(similarity, F.lit(length)), F.lit(TREES))


def next_length(links: DataFrame, length: int, similarity: float, recall: float) -> int:
    """The longest prefix, up to ``length``, at which texts keep their weakest link with the target recall.

    Texts count by how many like them there are for each one whose link was found.  One more
    text with a link at the threshold is assumed, so that few links prove little.
    """
    weakest = links.groupBy("text_id").agg(F.min("weakest").alias("weakest")).select("weakest")
    weakest = weakest.unionByName(links.sparkSession.range(1).select(F.lit(similarity).alias("weakest")))
    weight = 1 / meeting_chance(F.col("weakest"), length)
    shares = weakest.agg(*[F.sum(weight * meeting_chance(F.col("weakest"), n)) / F.sum(weight) for n in range(length + 1)]).first()
    return max((n for n in range(length + 1) if shares[n] >= recall), default=0)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of every text, sorted, and where each text's begin.

    A text of fewer words has one n-gram of all its words; one without words has none.
    """
    words = split_words(texts)
    counts = np.diff(words.offsets)
    grams = windows(words.hashes, width)
    owner = words.text_of
    inside = owner[:len(grams)] == owner[width - 1:] if len(grams) else np.zeros(0, bool)
    sets, owners = grams[inside], owner[:len(grams)][inside]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hashes[words.offsets[i]:words.offsets[i + 1]]
        sets, owners = np.append(sets, windows(own, len(own))), np.append(owners, i)
    order = np.lexsort((sets, owners))
    sets, owners = sets[order], owners[order]
    new = np.ones(len(sets), bool)
    new[1:] = (sets[1:] != sets[:-1]) | (owners[1:] != owners[:-1])
    sets, owners = sets[new], owners[new]
    return sets, np.searchsorted(owners, np.arange(len(texts) + 1))


def _signatures(width: int):
    """Per text: an identity of its n-gram set, the set's size and, tree after tree, ``DEPTH`` MinHash values of two bytes."""
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            sets, offsets = shingle_sets(part["text"], width)
            full = np.flatnonzero(np.diff(offsets))
            values = np.zeros((len(full), TREES * DEPTH), np.uint16)
            identity = np.zeros((len(full), 2), np.uint64)
            if len(full):
                at = offsets[full]
                for k, factor in enumerate(factors):
                    values[:, k] = mix(np.minimum.reduceat(mix_fast(sets, factor), at)) >> np.uint64(48)
                identity[:, 0] = np.add.reduceat(sets, at)
                identity[:, 1] = np.add.reduceat(mix(sets + np.uint64(1)), at)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].take(pa.array(full)),
                pa.array([i.tobytes() for i in identity], pa.binary()),
                pa.array(np.diff(offsets)[full].astype(np.int64)),
                pa.array([v.tobytes() for v in values], pa.binary()),
            ], names=["doc_id", "text_key", "n_grams", "signature"])

    return sign


def mix_fast(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A cheap permutation of already scrambled 64-bit values, one per factor."""
    out = values * factor
    return out ^ (out >> np.uint64(32))


def _sets(width: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            sets, offsets = shingle_sets(part["text"], width)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(
                [sets[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())], names=["doc_id", "grams"])

    return collect


def common_grams(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``one`` shares with each set of ``two``."""
    grams, column = np.unique(np.concatenate([*one, *two]), return_inverse=True)
    row = np.repeat(np.arange(len(one) + len(two)), [len(x) for x in (*one, *two)])
    first = row < len(one)
    both = (np.bincount(column[first], minlength=len(grams)) > 0) & (np.bincount(column[~first], minlength=len(grams)) > 0)
    column, row = (np.cumsum(both) - 1)[column][both[column]], row[both[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common, step = np.zeros((len(one), len(two)), np.float32), max(1, CELLS // (len(one) + len(two)))
    for start in range(0, int(both.sum()), step):
        part = slice(*np.searchsorted(column, [start, start + step]))
        has = np.zeros((len(one) + len(two), min(step, int(both.sum()) - start)), np.float32)
        has[row[part], column[part] - start] = 1
        common += has[:len(one)] @ has[len(one):].T
    return common


def prefix_keys(signatures: list[bytes], length: int) -> np.ndarray:
    """A number per text and tree that texts with the same prefix of that length have in common."""
    values = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(signatures), TREES, DEPTH)
    keys = np.zeros(values.shape[:2], np.uint64)
    for k in range(length):
        keys = mix(keys * np.uint64(5) + values[:, :, k] + np.uint64(1))
    return keys


def _linked(similarity: float, length: int, compared: int | None):
    """Compares the texts of two blocks of a node, or of one block with itself.

    Pairs that share a prefix of the length ``compared`` in any tree have been compared before.
    """
    def link(table: pa.Table) -> pa.Table:
        ids, block, tree = table["doc_id"].to_numpy(), table["block"].to_numpy(), table["tree"][0].as_py()
        signatures = table["signature"].to_pylist()
        known = [prefix_keys(signatures, length)[:, :tree]] + ([] if compared is None else [prefix_keys(signatures, compared)])
        grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        size = np.array([len(g) for g in grams])
        same = table["one"][0].as_py() == table["two"][0].as_py()
        left = np.flatnonzero(block == table["one"][0].as_py())
        right = left if same else np.flatnonzero(block == table["two"][0].as_py())
        due = np.triu(np.ones((len(left), len(right)), bool), 1) if same else np.ones((len(left), len(right)), bool)
        for keys in np.concatenate(known, axis=1).T:
            due &= keys[left][:, None] != keys[right]
        due &= np.minimum(size[left][:, None], size[right]) >= similarity * np.maximum(size[left][:, None], size[right])
        rows, columns = due.any(axis=1), due.any(axis=0)
        left, right, due = left[rows], right[columns], due[rows][:, columns]
        n_links, least, weakest = np.zeros(len(ids), np.int64), ids.copy(), np.ones(len(ids))
        if due.size:
            common = common_grams([grams[i] for i in left], [grams[i] for i in right])
            one, two = np.nonzero(due & (common >= similarity * (size[left][:, None] + size[right] - common) - 1e-4))
            # Ratios of whole numbers near the limit are decided in double precision.
            shared = common[one, two].astype(float)
            one, two = left[one], right[two]
            sure = shared >= similarity * (size[one] + size[two] - shared) - 1e-9
            one, two, shared = one[sure], two[sure], shared[sure]
            for side in (one, two):
                np.minimum.at(weakest, side, shared / (size[one] + size[two] - shared))
            n_links = np.bincount(one, minlength=len(ids)) + np.bincount(two, minlength=len(ids))
            while True:  # the smallest connected id spreads along the links
                before = least.copy()
                np.minimum.at(least, one, least[two])
                np.minimum.at(least, two, least[one])
                if (before == least).all():
                    break
        linked = n_links > 0
        return pa.table({"text_id": ids[linked], "least": least[linked], "n_links": n_links[linked], "weakest": weakest[linked]})

    return link


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _node_links(docs: DataFrame, texts: DataFrame, width: int, similarity: float, length: int,
                compared: int | None, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Links of texts that first meet at a prefix length, and the sets of texts that its nodes hold.

    ``compared`` is the length before this one and ``earlier`` the sets of its nodes.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    node = F.xxhash64(F.substring("signature", F.col("tree") * (2 * DEPTH) + 1, F.lit(2 * length))).alias("node")
    paths = texts.select("*", tree).select("doc_id", "n_grams", "tree", node)
    same = ["n", "n_grams", "first", "last", "members"]
    # Nodes with the same members are needed once, in the first tree that has them.
    nodes = _written(paths.groupBy("tree", "node")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("n_grams").alias("n_grams"), F.min("doc_id").alias("first"),
                          F.max("doc_id").alias("last"), F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("n > 1")
                     .groupBy(*same).agg(F.min(F.struct("tree", "node")).alias("at")), "nodes")
    new = nodes if earlier is None else nodes.join(earlier, same, "left_anti")
    new = new.select("at.*", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("n_grams") / BLOCK_GRAMS)).cast("int").alias("n_blocks"))
    placed = _written(paths.drop("n_grams").join(new, ["tree", "node"]), "node-members")

    # The ids grow with the documents, so they are merged and never broadcast.
    due = placed.select("doc_id").distinct().hint("merge")
    grams = docs.join(due, "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id bigint, grams binary")
    grams = grams.join(texts.select("doc_id", "signature").join(due, "doc_id", "left_semi"), "doc_id")
    block = F.pmod(F.xxhash64("doc_id", "tree"), F.col("n_blocks")).cast("int")
    dealt = (placed.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("other", "n_blocks"))
    links = _written(dealt.join(grams, "doc_id").groupBy("tree", "node", "one", "two")
                     .applyInArrow(_linked(similarity, length, compared), "text_id bigint, least bigint, n_links bigint, weakest double"), "links")
    return links, nodes.select(*same)


def similar_texts(docs: DataFrame, texts: DataFrame, width: int, similarity: float, recall: float) -> DataFrame:
    """Links between texts, from whole signatures down to the prefix length that the target recall needs."""
    length, compared = DEPTH, None
    links, sets = _node_links(docs, texts, width, similarity, length, None, None)
    while (shorter := next_length(links, length, similarity, recall)) < length:
        length, compared = shorter, length
        more, sets = _node_links(docs, texts, width, similarity, length, compared, sets)
        links = links.unionByName(more)
    return links


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                           similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``text_id`` and ``n_links``.

    ``class_id`` is the smallest id of the documents connected by links, ``text_id`` the
    smallest id with the same n-gram set, and ``n_links`` the number of other texts that are
    similar to that text.  Texts without words (also null ones) are classes of their
    own.  Ids must be unique; rows without an id are left out.  A ``recall`` of 1 compares all pairs.
    """
    docs = docs.where(docs[id_column].isNotNull()).select(
        docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    signed = _written(docs.mapInArrow(_signatures(width), "doc_id bigint, text_key binary, n_grams bigint, signature binary"), "signatures")
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("text_id"))
    members = _written(signed.select("doc_id", "text_key").join(texts, "text_key").select("doc_id", "text_id"), "texts")
    texts = _written(signed.join(members.where("doc_id = text_id").select("doc_id"), "doc_id", "left_semi").select("doc_id", "n_grams", "signature"), "different-texts")
    links = similar_texts(docs, texts, width, similarity, recall)

    classes = connected_classes(links.select(F.col("text_id").alias("a"), F.col("least").alias("b")))
    degrees = links.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    linked = classes.withColumnRenamed("node", "text_id").join(degrees, "text_id")
    return (docs.select("doc_id").join(members, "doc_id", "left").withColumn("text_id", F.coalesce("text_id", "doc_id"))
            .join(linked, "text_id", "left")
            .select("doc_id", F.coalesce("class_id", "text_id").alias("class_id"), "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those whose class has a member with a smaller id."""
    extra = near_duplicate_classes(docs, id_column, text_column).where("class_id <> doc_id").select(F.col("doc_id").alias(id_column))
    return docs.join(extra, id_column, "left_anti").select(docs.columns)
