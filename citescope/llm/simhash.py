"""Near-duplicate documents by SimHash and an index of byte positions.

A fingerprint has eight bytes. Two fingerprints that differ in at most three
bits agree in at least five of them, and any three positions lie in one of 14
sets of four whose other four positions form such a set too. So an index that
lists fingerprints by their bytes at each of these sets brings every linked
pair together in some list, while unrelated ones rarely share 32 bits. Within
a list the shared bytes of a pair are counted first; only pairs with enough of
them have their bits compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citescope.llm.components import connected_components
from citescope.llm.storage import stored

HASH_SEED = 42
#: Fingerprints of one index list that a task compares with each other.
LIST_BLOCK = 4096


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text: a bit is set if more than half of the
    hashes of its word shingles have it. No words: zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint): one row per document; fingerprint is the 64 bits as a bigint."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "fingerprint": prints.view(np.int64)})
    ids = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    return ids.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def position_sets(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that fingerprints at most `distance` bits
    apart agree at all positions of at least one set."""
    if distance > 3:
        return list(combinations(range(8), 8 - distance))
    return [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the given distinct fingerprints exactly as all links
    between them do, without listing every pair of a dense group."""
    found, rest = [], prints
    while rest.size:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            one = reached.pop()
            differing = one ^ rest
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - distance
            near[near] = np.bitwise_count(differing[near]) <= distance
            found += [(one, other) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return found


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): links between distinct fingerprints at most `distance` bits
    apart; enough of them to connect all that are linked.

    prints has distinct values in the column fingerprint. An index list longer
    than LIST_BLOCK is cut into blocks and every pair of its blocks compared
    in a group of its own, so no task holds a whole long list.
    """
    masks = [int.from_bytes(bytes(255 * (i in s) for i in range(8)), "little", signed=True)
             for s in position_sets(distance)]
    index = prints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias("positions", "bytes"))
    lists = (index.groupBy("positions", "bytes").count().where("count > 1")
             .withColumn("blocks", F.ceil(F.col("count") / LIST_BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = (index.join(lists, ["positions", "bytes"])
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 or own != other"))
    key = ["positions", "bytes", "first", "second"]
    groups = pairs.select("positions", "bytes", F.least("own", "other").alias("first"),
                          F.greatest("own", "other").alias("second"), "fingerprint")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, group in groupby(rows, key=lambda row: row[:4]):
            links = spanning_links(np.array([row[4] for row in group], np.int64).view(np.uint64), distance)
            if links:
                a, b = np.array(links, np.uint64).view(np.int64).T
                yield pa.record_batch({"a": np.ascontiguousarray(a), "b": np.ascontiguousarray(b)})
    return groups.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long")


def grouped(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, first) for every row of docs.

    first has the smallest doc_id that can be reached over links of at most
    `distance` differing bits, and the text_hash of one row with that doc_id
    there. It is null if no row of the group has a doc_id.
    """
    found = stored(fingerprints(docs, shingle_words))
    prints = found.groupBy("fingerprint").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))).alias("own_first"))
    roots = connected_components(near_links(prints, distance))
    rooted = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "own_first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("own_first").alias("first"))
    components = rooted.join(smallest, "root").select("fingerprint", "first")
    return found.join(components, "fingerprint").select("doc_id", "text_hash", "fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs.

    component_id is the smallest doc_id that can be reached over links of at
    most `distance` differing bits, the document itself included. Null and
    empty texts have fingerprint zero and link like any other. A repeated row
    is returned as often as it stands in docs; a null doc_id counts only if
    its component has no other.
    """
    return grouped(docs, shingle_words, distance).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, all columns kept.

    Rows without a doc_id stay; rows that are equal in every column count as
    one document. Different texts that share a doc_id are judged each on its own.
    """
    others = (grouped(docs, shingle_words, distance).where("doc_id != first.doc_id or text_hash != first.text_hash")
              .select("doc_id", F.col("text_hash").alias("_text_hash")))
    hashed = docs.withColumn("_text_hash", F.xxhash64(F.col("text").cast("string")))
    # distinct while the join's keys are there, so that texts are not shuffled once more
    return hashed.join(others, ["doc_id", "_text_hash"], "left_anti").distinct().select(*(f"`{c}`" for c in docs.columns))
