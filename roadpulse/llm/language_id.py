"""Language identification of web pages by fusing several kinds of evidence.

A page's text gives a likelihood for each language.  The language its markup
declares, its address suffix and its host add to it: how far each can be trusted
is counted over all pages, and the prior of a host leans on that of its domain,
which leans on that of its suffix and of all pages, the more so the fewer pages
there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import small_batches, stored
from roadpulse.llm.word_values import WordValues, sums_by_text

#: Labelled texts of each language that the text model is fitted on, about.
SAMPLE_PER_LANGUAGE = 1000
#: Hash buckets of byte trigrams.
BUCKETS = 1 << 15
#: However long a text is, its evidence counts as that of so many trigrams.
TEXT_EVIDENCE = 40.0
#: Pages that the next wider level counts as in a prior.
PRIOR_PAGES = 5.0


def trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams of every word with its end marks, and how many each word has."""
    marked = np.frombuffer(b"".join(b" " + word + b" " for word in words), np.uint8).astype(np.uint32)
    counts = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(counts + 2)
    inside = np.ones(len(marked), bool)
    inside[ends - 1] = inside[ends - 2] = False
    at = np.flatnonzero(inside)
    grams = marked[at] << 16 | marked[at + 1] << 8 | marked[at + 2]
    return (grams * np.uint32(2654435769)) >> np.uint32(17), counts


def hash_limit(wanted: int, size: int) -> int:
    """The 64-bit hash up to which about ``wanted`` of ``size`` rows lie, or all rows if there are fewer."""
    return min(2**64 - 1, 2**64 * wanted // size) - 2**63


def learn_trigrams(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages of the labelled texts, and the log-probability of each trigram bucket in each."""
    known = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"), docs["lang"].cast("string").alias("lang"))
    known = known.dropna()
    sizes = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return ["und"], np.zeros((BUCKETS, 1), np.float32)
    below = [(lang, hash_limit(per_language, size)) for lang, size in sizes.items()]
    limits = docs.sparkSession.createDataFrame(below, "lang string, below long")
    sample = known.join(F.broadcast(limits), "lang").where(F.xxhash64("doc_id") <= F.col("below"))
    sample = sample.select(F.col("text").cast("binary").alias("text"), "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                found, _ = trigrams(text.lower().split())
                totals[lang] = totals.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["lang", "bucket", "n"]
            )

    rows = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = np.full((BUCKETS, len(names)), 0.5, np.float32)
    column = {name: at for at, name in enumerate(names)}
    for row in rows.toLocalIterator():
        table[row.bucket, column[row.lang]] += row.n
    table /= table.sum(axis=0, dtype=np.float64).astype(np.float32)
    return names, np.log(table, out=table)


def page_evidence(pages: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """Per page: host, domain, suffix, declared language and the log-likelihood of its text in each language."""
    html = F.coalesce(pages["html"].cast("string"), F.lit(""))
    shown = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;", " ")
    host = F.lower(F.regexp_extract(F.coalesce(pages["url"].cast("string"), F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]*)", 1))
    parts = pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("declared"),
        shown.cast("binary").alias("text"),
    )
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def word_rows(words: list[bytes]) -> np.ndarray:
        found, counts = trigrams(words)
        return np.column_stack([sums_by_text(shared.value[found], counts), counts])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = WordValues(word_rows)
        for batch in small_batches(batches):
            texts = [text.lower().split() for text in batch["text"].to_pylist()]
            _, rows = values.of(texts)
            sums = sums_by_text(rows, np.fromiter(map(len, texts), np.int64, len(texts)))
            odds = sums[:, :-1] * np.minimum(1.0, TEXT_EVIDENCE / np.maximum(sums[:, -1:], 1))
            odds -= odds.max(axis=1, keepdims=True)
            arrays = [batch[name] for name in ("page_id", "host", "domain", "suffix", "declared")]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(odds.tolist(), pa.list_(pa.float64()))],
                ["page_id", "host", "domain", "suffix", "declared", "text_odds"],
            )

    schema = "page_id long, host string, domain string, suffix string, declared string, text_odds array<double>"
    return parts.mapInArrow(score, schema)


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``lang``, its probability ``confidence`` and the evidence.

    ``docs`` gives labelled texts (``text``, ``lang``) to learn the languages from.
    Pages without text, address or declared language are judged by what they have;
    with no evidence at all they get the commonest language.  Without labelled
    texts every page is ``und``.
    """
    names, table = learn_trigrams(docs)
    evidence = stored(page_evidence(pages, names, table))
    size = len(names)
    total = F.aggregate("text_odds", F.lit(0.0), lambda a, x: a + F.exp(x))
    chances = F.transform("text_odds", lambda x: F.exp(x) / F.col("total"))
    judged = evidence.withColumn("total", total).withColumn("chances", chances).drop("total")

    def counted(*keys: str) -> DataFrame:
        """Pages in each language by their texts, as one array per key."""
        sums = judged.groupBy(*keys).agg(*(F.sum(F.col("chances")[i]).alias(f"n{i}") for i in range(size)))
        return sums.select(*keys, F.array(*(f"n{i}" for i in range(size))).alias(f"{keys[0] if keys else 'all'}_pages"))

    overall = np.array([max(value or 0.0, 1e-3) for value in counted().first()[0]])
    overall /= overall.sum()
    rows = judged
    for key in ("suffix", "domain", "host", "declared"):
        rows = rows.join(counted(key), key)

    def leaned(pages_there: np.ndarray, own: np.ndarray, wider: np.ndarray) -> np.ndarray:
        """Shares at a level, without the page's own text, which is counted apart."""
        others = np.maximum(pages_there - own, 0.0)
        return (others + PRIOR_PAGES * wider) / (others.sum(axis=1, keepdims=True) + PRIOR_PAGES)

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text_odds, own, *levels, declared = (
                batch[name].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                for name in ("text_odds", "chances", "suffix_pages", "domain_pages", "host_pages", "declared_pages")
            )
            prior = overall
            for level in levels:
                prior = leaned(level, own, prior)
            odds = text_odds + np.log(prior) + np.log(leaned(declared, own, overall)) - np.log(overall)
            # Of equally likely languages the last by name is taken.
            best = size - 1 - odds[:, ::-1].argmax(axis=1)
            confidence = 1 / np.exp(odds - odds.max(axis=1, keepdims=True)).sum(axis=1)
            langs = pa.array(names, pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["page_id"], langs.take(pa.array(best)), pa.array(confidence, pa.float64()),
                    langs.take(pa.array(text_odds.argmax(axis=1))), batch["declared"], batch["host"],
                ],
                ["page_id", "lang", "confidence", "text_lang", "declared", "host"],
            )

    schema = "page_id long, lang string, confidence double, text_lang string, declared string, host string"
    return rows.mapInArrow(fuse, schema)
