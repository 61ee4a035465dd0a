"""Groups of documents with similar word shingles, found by the rare features of their sets.

All sets order their features alike: those that many texts have come last.  Two
similar sets have a common feature among the first of each, since what follows
would be too little for the intersection that they need.  So texts meet by these
first features only, and a common passage brings no texts together unless it is
most of them.  Texts that share such a feature are compared exactly: first with a
few that lead the feature's group, then all that this has not joined, with each
other.  No similar pair is left out, however the rows are dealt.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.batches import map_texts
from quarry.llm.components import components
from quarry.llm.keyed import bucket_count, deal, meet, ranks

#: Least intersection in hundredths of the union.
SIMILARITY = 75
#: Members of a feature's group that all its members are compared with first.
LEADERS = 12
#: Texts of a slice that have a feature which the order of features counts as common, and how many such features it holds.
COMMON, MOST_COMMON = 3, 1 << 18
#: Least bits of a set's sketch, and bits for each feature; the number is rounded up to a power of two.
LEAST_BITS, BITS_PER_FEATURE = 512, 4
#: Crowded groups of a set, the least ones, that the set carries to tell where a pair has been compared before.
GROUPS_CARRIED = 32
#: Members of a crowded group that one step compares with as many others.
BLOCK = 1024


def first_features(features: np.ndarray, owner: np.ndarray, sizes: np.ndarray, common: np.ndarray,
                   similarity: int = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the features by which similar sets meet, and how many of the set's are left from each one on.

    ``features`` are distinct and sorted for each owner, an ascending index into
    ``sizes``.  ``common`` has features and their counts as rows, sorted by feature.
    """
    weight = np.zeros(len(features), np.int64)
    if common.shape[1]:
        at = np.minimum(np.searchsorted(common[0], features), common.shape[1] - 1)
        weight = np.where(common[0][at] == features, common[1][at].astype(np.int64), 0)
    order = np.argsort(owner * (weight.max(initial=0) + 1) + weight, kind="stable")
    left = np.cumsum(sizes)[owner] - np.arange(len(owner))
    kept = 100 * left >= similarity * sizes[owner]
    return order[kept], left[kept]


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each whole set."""
    return np.array([W.mix(W.mix(x).sum(keepdims=True) + np.uint64(len(x)))[0] for x in sets], np.uint64)


def _sketch(features: np.ndarray) -> bytes:
    """Bits that the features flip.  Two sets differ in at least as many features as bits."""
    size = 1 << int(max(LEAST_BITS, BITS_PER_FEATURE * len(features)) - 1).bit_length()
    return np.packbits((np.bincount(features % size, minlength=size) & 1).astype(bool)).tobytes()


def _describe(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Size, hash and sketch of each set; the slice's common features stand in its first row."""
    sets = W.distinct_sets(*W.text_shingles(batch.column("text")))
    features = np.sort(np.concatenate([*sets, np.zeros(0, np.uint64)]))
    common = np.unique(features[COMMON - 1:][features[COMMON - 1:] == features[:max(len(features) - COMMON + 1, 0)]])
    sketches = [_sketch((x >> np.uint64(20)).astype(np.int64)) for x in sets]
    return pa.record_batch({
        "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
        "set_id": pa.array(_set_ids(sets).view(np.int64)), "sketch": pa.array(sketches, pa.binary()),
        "common": pa.array([common.view(np.int64)] + [None] * (len(sets) - 1), pa.list_(pa.int64()))})


def _common_features(rows: DataFrame) -> np.ndarray:
    """The features that most slices call common, with the number of these, sorted by feature."""
    found = (rows.where("common is not null").select(F.explode("common").alias("feature")).groupBy("feature").count()
             .orderBy(F.desc("count"), "feature").limit(MOST_COMMON).toArrow())
    feature, count = (found.column(x).to_numpy().astype(np.int64).view(np.uint64) for x in ("feature", "count"))
    order = np.argsort(feature)
    return np.stack((feature[order], count[order]))


def _deal_features(buckets: int, similarity: int, common: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = W.distinct_sets(*W.text_shingles(batch.column("text")))
    ids = _set_ids(sets)
    _, which = np.unique(ids, return_index=True)
    sets = [sets[i] for i in which]
    sizes = np.array([len(x) for x in sets], np.int64)
    features, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    at, left = first_features(features, owner, sizes, common, similarity)
    return deal({"feature": features[at], "set_id": ids[which][owner[at]], "n_left": left.astype(np.int32),
                 "n": sizes[owner[at]].astype(np.int32)}, features[at], buckets)


def _may_be_similar(similarity: int, left_a, left_b, n_a, n_b):
    """Whether sets whose first common feature has so many features from it on can be similar."""
    return np.minimum(left_a, left_b) * (100 + similarity) >= similarity * (n_a + n_b)


def _candidates(similarity: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Pairs of each text with the leaders of its groups, and the groups that have more members than these."""
    feature, owner = columns["feature"], columns["set_id"]
    order = np.lexsort((owner, W.mix(owner.view(np.uint64)), feature))
    feature, owner = feature[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (feature[1:] != feature[:-1]) | (owner[1:] != owner[:-1])
    feature, owner = feature[new], owner[new]
    left, n = (columns[x][order[new]].astype(np.int64) for x in ("n_left", "n"))
    _, first, place = ranks(feature, np.arange(len(feature)))
    pairs = [np.zeros((0, 2), np.int64)]
    for leader in range(LEADERS):
        later = np.flatnonzero(place > leader)
        lead = first[later] + leader
        near = _may_be_similar(similarity, left[later], left[lead], n[later], n[lead])
        pairs.append(np.stack((owner[later[near]], owner[lead[near]]), 1))
    pairs = np.sort(np.concatenate(pairs), 1)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]).any(1)
    pairs = pairs[new]
    # A group with two members beyond the leaders has a pair that is still to be compared.
    crowded = np.isin(first, first[place == LEADERS + 1])
    begins = np.flatnonzero(place[crowded] == 0)
    members = pa.ListArray.from_arrays(pa.array(np.append(begins, crowded.sum()), pa.int32()), pa.array(owner[crowded]))
    return pa.record_batch({
        **{name: pa.concat_arrays([pa.array(pairs[:, i]), pa.nulls(len(begins), pa.int64())])
           for i, name in enumerate("ab")},
        "members": pa.concat_arrays([pa.nulls(len(pairs), members.type), members])})


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits that differ between rows of sketches; the longer ones are folded to the length of the others."""
    while a.shape[1] > b.shape[1]:
        a = a[:, :a.shape[1] // 2] ^ a[:, a.shape[1] // 2:]
    while b.shape[1] > a.shape[1]:
        b = b[:, :b.shape[1] // 2] ^ b[:, b.shape[1] // 2:]
    return np.bitwise_count(a ^ b).sum(1, dtype=np.int64)


def _rows(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)


def _near_pairs(similarity: int, batches):
    """Leave out pairs that cannot be similar by their sizes or sketches."""
    for batch in batches:
        n_a, n_b = (batch.column(x).to_numpy() for x in ("n_a", "n_b"))
        near = 100 * np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b)
        a, b = (batch.column(x).to_pylist() for x in ("sketch_a", "sketch_b"))
        lengths = np.array([(len(x), len(y)) for x, y in zip(a, b)]).reshape(-1, 2)
        for pair in np.unique(lengths[near], axis=0):
            at = np.flatnonzero(near & (lengths == pair).all(1))
            apart = _apart(_rows([a[i] for i in at]), _rows([b[i] for i in at]))
            near[at] = apart * (100 + similarity) <= (n_a + n_b)[at] * (100 - similarity)
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _not_joined(similarity: int, members: pa.Table) -> pa.Table:
    """Pairs of two blocks of a group that are in different components and can be similar.

    A pair that shares a lesser group is left to that one.
    """
    group = members.column("group")[0].as_py()
    lesser = [frozenset(g for g in groups if g < group) for groups in members.column("groups").to_pylist()]
    ids, component, n, own, one, other = (members.column(x).to_numpy()
                                          for x in ("set_id", "component", "n", "block", "one", "other"))
    sketches = members.column("sketch").to_pylist()
    length = np.array([len(x) for x in sketches])
    place, rows = np.zeros(len(ids), np.int64), {}
    for size in np.unique(length):
        held = np.flatnonzero(length == size)
        place[held], rows[size] = np.arange(len(held)), _rows([sketches[i] for i in held])
    left, right = np.flatnonzero(own == one), np.flatnonzero(own == other)
    found = [np.zeros((2, 0), np.int64)]
    for at in left:
        beside = right[(component[right] != component[at]) & ((ids[right] > ids[at]) | (one[0] != other[0]))]
        beside = beside[100 * np.minimum(n[at], n[beside]) >= similarity * np.maximum(n[at], n[beside])]
        apart = np.zeros(len(beside), np.int64)
        for size in np.unique(length[beside]):
            held = length[beside] == size
            apart[held] = _apart(rows[length[at]][place[at]][None], rows[size][place[beside[held]]])
        beside = beside[apart * (100 + similarity) <= (n[at] + n[beside]) * (100 - similarity)]
        beside = np.array([b for b in beside.tolist() if lesser[at].isdisjoint(lesser[b])], np.int64)
        found.append(np.stack((np.full(len(beside), ids[at]), ids[beside])))
    a, b = np.sort(np.concatenate(found, 1), 0)
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def _rest(groups: DataFrame, sets: DataFrame, components_: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of crowded groups' members that are not joined yet and can be similar.

    Many features have the same members, which are compared once.  A group is cut into blocks, and
    each pair of blocks is a step of its own, so that no step holds more than two blocks.
    """
    once = groups.select(F.xxhash64("members").alias("group"), "members").dropDuplicates(["group"])
    members = (once.select("group", F.ceil(F.size("members") / BLOCK).alias("blocks"), F.explode("members").alias("set_id"))
               .join(components_.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    split = (members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("group"))
    carried = members.groupBy("set_id").agg(
        F.slice(F.array_sort(F.collect_list("group")), 1, GROUPS_CARRIED).alias("groups"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")

    def compared(table):
        return _not_joined(similarity, table)

    return (members.join(split, "group").join(sets.select("set_id", "n", "sketch").join(carried, "set_id"), "set_id")
            .withColumn("block", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
            .select("group", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block",
                    "set_id", "component", "n", "sketch", "groups")
            .groupBy("group", "one", "other").applyInArrow(compared, "a long, b long"))


def _shingle_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = W.distinct_sets(*W.text_shingles(batch.column("text")))
    found = pa.record_batch({"set_id": batch.column("set_id"),
                             "shingles": pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))})
    # Rows may share an id, but only those with this very set are meant.
    return found.filter(pa.array(_set_ids(sets).view(np.int64) == batch.column("set_id").to_numpy()))


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, path: str, similarity: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets that are similar; intermediate tables are written under ``path``."""
    (pairs.distinct()
     .join(sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a")), "a")
     .join(sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b")), "b")
     .mapInArrow(partial(_near_pairs, similarity), "a long, b long").write.parquet(f"{path}/near"))
    pairs = docs.sparkSession.read.parquet(f"{path}/near")
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # Written, so that Spark knows its size and need not shuffle all texts when only few are chosen.
    named.join(sets.select("set_id", "doc_id"), "set_id").write.parquet(f"{path}/chosen")
    chosen = docs.sparkSession.read.parquet(f"{path}/chosen")
    texts = map_texts(docs.join(chosen, "doc_id"), _shingle_sets, "set_id long, shingles array<long>")
    return (pairs.join(texts.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(texts.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
            .withColumn("shared", F.size(F.array_intersect("x", "y")))
            .where(100 * F.col("shared") >= similarity * (F.size("x") + F.size("y") - F.col("shared")))
            .select("a", "b"))


def similar_groups(docs: DataFrame, path: str, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Shingles are runs of five lower-cased words; a shorter text is one shingle, and
    a text without words has none and is linked with nothing.  Two texts are linked
    when 100 * intersection >= similarity * union; ``component_id`` is the least
    doc_id that links reach.  Rows without doc_id keep their row and link no others.  Other columns are ignored.  Intermediate tables
    are written under ``path``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    map_texts(docs, _describe, "doc_id long, n_shingles long, set_id long, sketch binary, common array<long>") \
        .write.parquet(f"{path}/sets")
    rows = spark.read.parquet(f"{path}/sets")
    full = rows.where("n_shingles > 0")
    sets = full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
                                      F.first("sketch").alias("sketch"))
    dealt = map_texts(docs, partial(_deal_features, bucket_count(spark), similarity, _common_features(rows)),
                      "bucket int, feature array<long>, set_id array<long>, n_left array<int>, n array<int>")
    meet(dealt, partial(_candidates, similarity), "a long, b long, members array<long>").write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    groups = components(_links(docs, sets, met.where("a is not null").select("a", "b"), f"{path}/pairs", similarity))
    _rest(met.where("members is not null"), sets, groups, similarity).write.parquet(f"{path}/rest")
    rest = spark.read.parquet(f"{path}/rest")
    if not rest.isEmpty():
        more = _links(docs, sets, rest, f"{path}/more_pairs", similarity)
        groups = components(groups.toDF("a", "b").unionByName(more))
    owned = (sets.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    least = owned.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    owned = owned.join(least, "component").select("set_id", "component_id")
    return (rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(owned, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, path: str, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the least of their group; rows without words or doc_id stay."""
    groups = similar_groups(docs, path, similarity).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)
