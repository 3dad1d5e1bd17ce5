"""Groups of near-duplicate documents, found with set sketches and confirmed on full word sets.

A document is the set of its runs of five words.  Its sketch keeps, for each of
many hash functions, the smallest hash on an exponential scale, cut to a few bits.
Documents that agree on a band of such registers are candidates; a joint
likelihood estimate from both sketches drops those far from the threshold, and
the rest are compared on their full sets.

To keep big groups cheap, documents with equal sets are one, and each candidate is
first compared with the first document of its band only.  What these links leave
apart within a band is then compared pair by pair, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import small_batches, stored, texts_as_bytes
from roadpulse.llm.word_hashes import Words, hashed_words, mixed
from roadpulse.operators.components import connected_components

SHINGLE_WORDS = 5
#: Least similarity, in percent: shared shingles of all shingles of both.
SIMILAR_PERCENT = 75
#: Registers of a sketch, and how many make a band.  Two texts at the threshold share no band once in 100,000 times.
REGISTERS, BAND_REGISTERS = 128, 4
BANDS = REGISTERS // BAND_REGISTERS
#: Base and rate of the exponential scale of the registers.
BASE, RATE = 1.05, 20.0
#: Pairs estimated below are not compared in full; the estimate's error is about 0.04.
LEAST_ESTIMATE = 0.6
#: Documents of one band that are compared in one task at most.
BLOCK_DOCUMENTS = 1000

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (2, REGISTERS), np.uint64)
_FACTORS = _SEEDS[0] * np.uint64(2) + np.uint64(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles, and where each text's begin and end; a shorter text is one shingle."""
    sizes = words.ends - words.begins
    counts = np.where(sizes == 0, 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1))
    ends = np.cumsum(counts)
    first = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.begins - ends + counts, counts)
    return words.runs(first, np.minimum(first + SHINGLE_WORDS, np.repeat(words.ends, counts))), ends - counts, ends


def sketches(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Registers of each text, a row per text; every text has a shingle."""
    smallest = np.empty((REGISTERS, len(begins)))
    for at in range(REGISTERS):
        smallest[at] = np.minimum.reduceat((hashes ^ _SEEDS[1, at]) * _FACTORS[at], begins)
    exponential = -np.log1p(-(smallest.T + 1) / 2.0**64 * (1 - 1e-15)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 256, 0, 65535).astype("<u2")


def estimated_similarity(larger: np.ndarray, smaller: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs: registers of the first that are larger or smaller, and both set sizes."""
    u, v = a / (a + b), b / (a + b)
    equal = REGISTERS - larger - smaller
    best, value = np.zeros(len(a)), np.full(len(a), -np.inf)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1 - 1e-9)

    for step in np.linspace(0.4, 1, 31):
        similar = step * np.minimum(u / v, v / u)
        up, down = chance(u - v * similar), chance(v - u * similar)
        likely = larger * np.log(up) + smaller * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-9))
        best, value = np.where(likely > value, similar, best), np.maximum(likely, value)
    return best


def likely_pairs(registers: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the pairs (i, j) of sketches may reach the threshold."""
    low, high = np.minimum(sizes[i], sizes[j]), np.maximum(sizes[i], sizes[j])
    able = np.flatnonzero(100 * low >= SIMILAR_PERCENT * high)
    kept = np.zeros(len(i), bool)
    for part in np.array_split(able, len(able) // 50_000 + 1):
        x, y = registers[i[part]], registers[j[part]]
        larger, smaller = (x > y).sum(axis=1), (x < y).sum(axis=1)
        # With fewer equal registers than this no set sizes give a sufficient estimate.
        close = larger + smaller <= REGISTERS * (1 - 0.8 * LEAST_ESTIMATE)
        part, larger, smaller = part[close], larger[close], smaller[close]
        estimate = estimated_similarity(larger, smaller, sizes[i[part]].astype(float), sizes[j[part]].astype(float))
        kept[part] = estimate >= LEAST_ESTIMATE
    return kept


def pairs_apart(block: pa.Table, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Likely pairs of a block that are in different groups and agree on no band before the block's own.

    They come some at a time, and ``group`` is read anew for each lot: what the caller has
    joined by then is not paired again, so pairs never pile up.
    """
    own, sizes = block["own"].to_numpy(), block["size"].to_numpy()
    registers = np.frombuffer(b"".join(block["registers"].to_pylist()), "<u2").reshape(block.num_rows, REGISTERS)
    bands = registers.view("<u8")
    band = block["band"][0].as_py()
    across = block["low"][0] != block["high"][0]
    n = block.num_rows
    for some in np.array_split(np.arange(n), n * n // 40_000 + 1):
        apart = (np.arange(n) > some[:, None]) & (group != group[some, None])
        if across:
            apart &= own != own[some, None]
        i, j = np.nonzero(apart)
        i = some[i]
        new = ~(bands[i, :band] == bands[j, :band]).any(axis=1)
        i, j = i[new], j[new]
        kept = likely_pairs(registers, sizes, i, j)
        yield i[kept], j[kept]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets, as sorted hashes, reach the threshold."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared)


def summaries(docs: DataFrame) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, and its registers."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 256):
            hashes, begins, ends = shingles(hashed_words(batch["text"].to_pylist(), lower=True))
            sizes, digests = np.zeros(len(ends), np.int64), np.zeros((len(ends), 2), np.uint64)
            for at, (a, b) in enumerate(zip(begins.tolist(), ends.tolist(), strict=True)):
                own = np.unique(hashes[a:b])
                sizes[at] = len(own)
                digests[at] = own.sum(), mixed(own).sum()
            registers: list[bytes | None] = [None] * len(ends)
            full = np.flatnonzero(sizes)
            if len(full):
                for at, row in zip(full.tolist(), sketches(hashes, begins[full]), strict=True):
                    registers[at] = row.tobytes()
            arrays = [sizes, *digests.T.astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, arrays), pa.array(registers, pa.binary())], ["doc_id", "size", "d1", "d2", "registers"]
            )

    return texts_as_bytes(docs).mapInArrow(summarise, "doc_id long, size long, d1 long, d2 long, registers binary")


def _banded(sets: DataFrame) -> DataFrame:
    width = 2 * BAND_REGISTERS
    bands = sets.select("doc_id", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    return bands.select("doc_id", "band", F.xxhash64("band", F.expr(f"substring(registers, band * {width} + 1, {width})")).alias("bucket"))


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sketches do not rule a link out."""
    own = sets.select("doc_id", "size", "registers")
    for end in ("a", "b"):
        pairs = pairs.join(own.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}"), F.col("registers").alias(f"registers_{end}")), end)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            n = batch.num_rows
            rows = [np.frombuffer(b"".join(batch[f"registers_{end}"].to_pylist()), "<u2").reshape(n, REGISTERS) for end in "ab"]
            sizes = np.concatenate([batch["size_a"].to_numpy(), batch["size_b"].to_numpy()])
            kept = likely_pairs(np.concatenate(rows), sizes, np.arange(n), np.arange(n) + n)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    return pairs.mapInArrow(choose, "b long, a long" if pairs.columns[0] == "b" else "a long, b long").select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full sets reach the threshold."""
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 256):
            n = batch.num_rows
            both = batch["text_a"].to_pylist() + batch["text_b"].to_pylist()
            numbers: dict[bytes, int] = {}
            places = [numbers.setdefault(text, len(numbers)) for text in both]
            hashes, begins, ends = shingles(hashed_words(list(numbers), lower=True))
            sets = [np.unique(hashes[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            kept = []
            for i, j in zip(places[:n], places[n:], strict=True):
                kept.append(similar(sets[i], sets[j]))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _links_left(buckets: DataFrame, labels: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents that share a band but no group yet, as many as it takes to join their groups.

    The documents of a band are dealt into blocks, and every two blocks meet in one
    task, first with their sketches, then, as far as they have likely partners,
    with their texts.
    """
    named = buckets.join(labels, "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id")).drop("component")
    split = named.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
    split = split.where("low < high").select("bucket", F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    rows = named.join(split, "bucket").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other")
    rows = rows.join(sets.select("doc_id", "size", "registers"), "doc_id")
    block = ["bucket", "low", "high"]
    # Comparing takes long for few bytes, so the tasks' number is set here rather than by their size.
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def with_partners(rows: pa.Table) -> pa.Table:
        likely = np.zeros(rows.num_rows, bool)
        for pair in pairs_apart(rows, rows["label"].to_numpy()):
            likely[np.concatenate(pair)] = True
        return rows.filter(pa.array(likely))

    def link(rows: pa.Table) -> pa.Table:
        hashes, begins, ends = shingles(hashed_words(rows["text"].to_pylist(), lower=True))
        sets = [np.unique(hashes[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
        ids, group = rows["doc_id"].to_pylist(), rows["label"].to_numpy().copy()
        links = []
        for first, second in pairs_apart(rows, group):
            for i, j in zip(first.tolist(), second.tolist(), strict=True):
                if group[i] != group[j] and similar(sets[i], sets[j]):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table([pa.array([pair[end] for pair in links], pa.int64()) for end in (0, 1)], ["a", "b"])

    near = rows.repartition(tasks, *block).groupBy(*block).applyInArrow(with_partners, rows.schema)
    return near.join(texts, "doc_id").repartition(tasks, *block).groupBy(*block).applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Documents are linked if they share at least three quarters of their shingles;
    groups are what links connect.  Missing texts and texts without words are groups
    of their own, as are rows without an id.  Rows that repeat an id are one document.
    """
    summary = stored(summaries(docs))
    digest = ["size", "d1", "d2"]
    sets = summary.where("size > 0 and doc_id is not null").groupBy(*digest)
    sets = stored(sets.agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")))
    banded = _banded(sets)
    leaders = banded.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    buckets = stored(banded.join(leaders, "bucket").select("bucket", "band", "doc_id", "leader"))
    texts = texts_as_bytes(docs).join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = stored(texts.dropDuplicates(["doc_id"]))
    pairs = buckets.where("doc_id > leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_confirmed(_plausible(pairs, sets), texts))
    labels = connected_components(links)
    rest = _links_left(buckets.drop("leader"), labels.withColumnRenamed("node", "doc_id"), sets, texts)
    labels = connected_components(links.unionByName(rest))
    groups = sets.join(labels, sets["doc_id"] == labels["node"], "left")
    groups = groups.select(*digest, F.coalesce("component", "doc_id").alias("component_id"))
    found = summary.join(groups, digest, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
    return found


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """The group of each document, and whether it is the one of its group that stays."""
    groups = near_duplicate_groups(docs)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The first document of every group, with all its columns."""
    copies = near_duplicate_report(docs).where("not kept").select(F.col("doc_id").alias("_copy_id")).distinct()
    return docs.join(copies, F.col("_copy_id") == docs["doc_id"], "left_anti")
