"""Corpus operators against plain re-computations on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import (
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_counts,
    toxicity,
)
from roadpulse.llm.licence_notices import LicenceNotices, licence_texts
from roadpulse.llm.queries import byte_vocabulary
from roadpulse.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row string, label string"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, blanks of all kinds, one very long text."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)] + ["Été", "straße", "日本"]

    def prose(n: int) -> list[str]:
        return draw.choices(vocabulary, k=n)

    passage, base = prose(60), prose(200)
    texts: list[str | None] = [None, "", " \t\n\x0b\x0c\r", "one", "One  ONE\tone", "x\x85y z   w"]
    texts += [" ".join(base), " ".join(base), " ".join(base).upper()]
    for changes in (1, 3, 6, 12, 25):
        near = list(base)
        for at in draw.sample(range(200), changes):
            near[at] = "changed"
        texts.append("  ".join(near))
    texts += [" ".join([*prose(30), *passage, *prose(30)]) + "\nlast line." for _ in range(6)]
    texts += [" ".join(passage * 3), " ".join(prose(30_000)), "a" * 5000, "the same four words " * 20]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 % 101, text, None if i % 5 == 0 else "en", "s", "7", "r", "x") for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows) -> dict:
    return {row["doc_id"]: row for row in rows.collect()}


def test_benchmark_passages(spark, docs, rows, nothing):
    texts = {row[0]: row[1] or "" for row in rows}
    source = re.findall(r"\S+", next(t for t in texts.values() if t.endswith("last line.")))
    items = [(1, " ".join(source[40:70]).upper()), (2, "One"), (2, "one"), (3, None), (4, "..."), (None, " ".join(source[35:47]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(item)
    expected = {}
    for doc, text in texts.items():
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        found = sorted(str(i) for i in found if i is not None)
        expected[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit))
    got = {doc: tuple(row)[1:] for doc, row in by_id(decontamination.passage_report(docs, benchmark)).items()}
    assert got == expected and any(e[1] for e in expected.values())
    in_blocks = by_id(decontamination.benchmark_passages(docs, benchmark, block_windows=5))
    whole = by_id(decontamination.benchmark_passages(docs, benchmark))
    assert {k: (v.spans, v["items"]) for k, v in in_blocks.items()} == {k: (v.spans, v["items"]) for k, v in whole.items()}
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and set(by_id(kept)) == {k for k, e in expected.items() if not e[4]}
    assert decontamination.passage_report(nothing, benchmark).count() == 0
    assert not decontamination.passage_report(docs, benchmark.limit(0)).where("contaminated").count()


@pytest.mark.parametrize("chunk_bytes", [3000, 10_000_000])
def test_repeated_passages(docs, rows, nothing, chunk_bytes):
    seen, expected = set(), {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[doc] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    out = substring_dedup.without_repeats(docs.drop("n_words"), chunk_bytes)
    got = by_id(out)
    assert {k: (v.n_words, v.n_removed, re.findall(r"[^\x20\x09-\x0D]+", v.text)) for k, v in got.items()} == expected
    assert all(got[r[0]].text == r[1] for r in rows if r[1] is not None and not expected[r[0]][1])
    assert {(v.row, v.label) for v in got.values()} == {("r", "x")}
    assert substring_dedup.without_repeats(nothing).count() == 0


def test_rows_are_dropped_by_their_own_text(spark):
    """Rows that share an id or have none are judged apart."""
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, item, "a"), (1, "clean", "b"), (None, item, "c"), (None, "clean", "d"), (None, None, "e"), (2, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _passages string").withColumnRenamed("_passages", "mark")
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    for blocks in (1, 100):
        found = decontamination.benchmark_passages(docs, benchmark, block_windows=blocks).collect()
        assert sorted((r.n_words, len(r.spans), tuple(r["items"])) for r in found) == [(0, 0, ())] * 2 + [(1, 0, ())] * 2 + [(11, 1, ("i",))] * 2
    assert {r.mark for r in decontamination.without_contaminated(docs, benchmark).collect()} == {"b", "d", "e", "f"}
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    texts = spark.createDataFrame([(i, "good fine text" if i % 2 else "junk junk spam") for i in range(400)], "doc_id long, text string")
    model = quality_classifier.fit_quality(texts, labels)
    mixed = texts.where("doc_id < 2").select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert [r.text for r in mixed.where(quality_classifier.quality_score(mixed, model) >= 0.3).collect()] == ["good fine text"]


def test_near_duplicate_groups(docs, rows, nothing):
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicates.near_duplicate_report(docs))
    assert {k: (v.n_shingles, v.component_id, v.kept) for k, v in got.items()} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets
    }
    assert near_duplicates.one_of_each_group(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_report(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_token_counts_and_packing_keep_every_token(docs, rows, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = byte_vocabulary()
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    ids = {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in rows}
    counts = by_id(token_counts.token_counts(docs, vocabulary))
    assert {k: v.n_tokens for k, v in counts.items()} == {k: len(v) for k, v in ids.items()}
    assert {k: v.n_bytes for k, v in counts.items()} == {r[0]: len((r[1] or "").encode()) for r in rows}
    pieces = packing.pack_documents(docs, vocabulary, 256).collect()
    texts, sequences = defaultdict(dict), defaultdict(dict)
    for piece in pieces:
        own = [int.from_bytes(piece.ids[k : k + 4], "little") for k in range(0, len(piece.ids), 4)]
        assert len(own) == piece.length and piece.doc_tokens == len(ids[piece.doc_id]) + 1
        texts[piece.doc_id][piece.start] = own
        sequences[piece.sequence_id][piece.offset] = piece.length
    assert {k: [i for _, part in sorted(v.items()) for i in part] for k, v in texts.items()} == {k: [*v, 1] for k, v in ids.items()}
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts.items()):
            assert offset == at
            at += length
        assert at <= 256
        padding += 0 if at & (at - 1) == 0 else 256 - at
    assert padding < 0.06 * sum(map(len, ids.values()))
    assert packing.pack_documents(nothing, vocabulary).count() == token_counts.token_counts(nothing, vocabulary).count() == 0


def test_text_statistics_and_rules(docs, rows, nothing):
    got = by_id(quality_rules.quality_verdicts(docs))
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality_rules.quality_verdicts(nothing).count() == 0


def test_outliers_are_rejected_in_large_and_small_sources(spark):
    """Made-up prose with a few texts of odd make-up, in a large source, a small one and one with nothing else."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(500)]

    def prose():
        return ". ".join(" ".join(draw.choices(words, k=draw.randint(6, 14))).capitalize() for _ in range(8)) + "."

    junk = ["".join(draw.choices("#$%&*", k=6)) for _ in range(90)]
    rows = [(i, prose(), "en", "large" if i % 20 else "small") for i in range(1200)]
    rows += [(5000 + i, " ".join(draw.sample(junk, 60)), "en", source) for i, source in enumerate(["large", "small", "junk", "junk"])]
    got = by_id(quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [got[5000 + i].kept for i in range(4)] == [False] * 4 and not any(got[5000 + i].base_failed for i in range(4))
    assert sum(got[i].kept for i in range(1200)) > 1170


def held_out_accuracy(scored, labels, label):
    held = scored.where("held_out").join(labels, "doc_id")
    return held.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_classifiers_on_held_out_documents(spark, medium_dir, docs, nothing):
    texts, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    quality = quality_classifier.quality_report(texts, labels)
    assert quality.count() == texts.count()
    assert held_out_accuracy(quality, labels, "quality") > 0.95
    assert held_out_accuracy(toxicity.toxicity_report(texts, labels), labels, "toxic") > 0.92
    fold = quality.where("held_out").select("doc_id").first()[0]
    assert zlib.crc32(str(fold).encode()) % 5 == 0
    for report in (quality_classifier.quality_report, toxicity.toxicity_report):
        assert report(docs, labels.limit(0)).where("score between 0 and 1").count() == docs.count()
        assert report(nothing, labels).count() == 0


def test_toxic_texts_rank_first_in_every_language(spark):
    """Held-out toxic texts outscore clean ones of their language, and few clean ones are called toxic."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    texts, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    report = toxicity.toxicity_report(texts, labels).where("held_out")
    held = report.join(labels.select("doc_id", "toxic"), "doc_id").join(texts.select("doc_id", "lang"), "doc_id").toPandas()
    for lang, group in held.dropna().groupby("lang"):
        toxic = group["toxic"] == 1
        n_toxic, n_clean = toxic.sum(), (~toxic).sum()
        outscored = group["score"].rank()[toxic].sum() - n_toxic * (n_toxic + 1) / 2
        assert outscored / (n_toxic * n_clean) > 0.95, lang
        assert group["predicted"][toxic].mean() > 0.85, lang
        assert group["predicted"][~toxic].mean() < 0.05, lang


def test_quality_scores_keep_the_share_of_good_labels_when_sampled(spark):
    """Texts that say nothing of their quality score as often good as labels are, whatever the sample's size."""
    texts = spark.createDataFrame([(i, "the same words") for i in range(700)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 > 0)) for i in range(700)], "doc_id long, quality int")
    for per_class in (40, 1000):
        model = quality_classifier.fit_quality(texts, labels, per_class)
        score = quality_classifier.quality_scores(texts.limit(1), model).first().score
        assert abs(score - 6 / 7) < 0.05


def test_languages_of_pages(spark, docs, nothing):
    """Invented pages in two invented languages."""
    texts = spark.createDataFrame(
        [(i, " ".join(["gato", "casa", "verde"] if i % 2 else ["hund", "haus", "grün"]) * 20, "es" if i % 2 else "de") for i in range(40)],
        "doc_id long, text string, lang string",
    )
    pages = [(i, f"https://shop.example.{'es' if i % 2 else 'de'}/p{i}", "<p>verde casa gato</p>" if i % 2 else "<p>hund haus</p>") for i in range(30)]
    pages += [(100, "https://shop.example.es/empty", None), (101, None, "<html lang=de>"), (102, None, None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in language_id.identify_languages(pages, texts).collect()}
    assert all(got[i] == ("es" if i % 2 else "de") for i in range(30)) and got[100] == "es" and len(got) == 33
    assert {r.lang for r in language_id.identify_languages(pages, nothing).collect()} == {"und"}
    assert language_id.identify_languages(pages.limit(0), texts).count() == 0
    # The stored evidence is read once for each level's counts and once for the pages themselves.
    plan = language_id.identify_languages(pages, texts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") <= 5


def test_every_labelled_language_is_learned(spark):
    """Invented languages, each with words of its own, more than a few common ones."""
    draw = random.Random(5)
    words = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for _ in range(90)]
    texts = [(i, " ".join(draw.choices(words[i % 90], k=30)), f"l{i % 90:02}") for i in range(270)]
    pages = [(i, None, f"<p>{' '.join(draw.choices(own, k=20))}</p>") for i, own in enumerate(words)]
    texts = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.lang for r in language_id.identify_languages(pages, texts).collect()} == {i: f"l{i:02}" for i in range(90)}
    for size in (10, 10**6, 10**10, 10**13):
        share = (language_id.hash_limit(1000, size) + 2**63) / 2**64
        assert share * size == pytest.approx(min(size, 1000), rel=0.01)


def test_licenses_are_own_or_inherited(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/x.txt", "no notice"),
        (3, "a/b/y.txt", "Text.\nLicensed under the Apache License, Version 2.0."),
        (4, "z/x.txt", "permission to land"),
        (5, None, None),
        (6, "a/b/c/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."),
    ]
    got = {r.doc_id: (r.licenses, r.origin, r.folder) for r in license_scan.file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {
        1: (["MIT"], "own", None),
        2: (["GPL-3.0"], "inherited", "a/b/c"),
        3: (["Apache-2.0"], "own", None),
        4: (None, None, None),
        5: (None, None, None),
        6: (["GPL-3.0"], "own", None),
    }


def test_licence_texts_headers_and_identifiers():
    notices, texts = LicenceNotices(), dict(licence_texts())
    for name, text in texts.items():
        wrapped = "\n".join(" * " + line for part in text.split("\n\n") for line in [*textwrap.wrap(part, 60), ""])
        assert notices.of(text) == notices.of(f"/*\n{wrapped}*/\nint main() {{ return 0; }}") == [name]
    # The holder is made up for the test.
    other_holder = texts["BSD-3-Clause"].replace("the University", "Example Ltd").replace("REGENTS", "COPYRIGHT HOLDERS")
    assert notices.of(other_holder) == ["BSD-3-Clause"]
    assert notices.of(texts["MIT"] + "\n\nCopyright (c) Example Ltd\n\n" + other_holder) == ["BSD-3-Clause", "MIT"]
    header = """# Example is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# You should have received a copy of the GNU {} Public License
# along with Example.  If not, see <https://www.gnu.org/licenses/>.
import example"""
    for kind, version, name in (("General", 2, "GPL-2.0"), ("General", 3, "GPL-3.0"), ("Lesser General", 3, "LGPL-3.0"), ("Affero General", 3, "AGPL-3.0")):
        assert notices.of(header.format(kind, version, kind)) == [name]
    assert notices.of("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR ISC */\nint x;") == ["GPL-2.0", "ISC"]
    assert notices.of("GNU GENERAL PUBLIC LICENSE") == []


def test_pipeline_keeps_clean_documents_and_packs_them(spark, small_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    assert "TOKENIZER_DIR" in os.environ
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs
    for _, stage in pipeline.STAGES[:-1]:
        after = stage(spark, before, small_dir)
        assert after.columns == docs.columns
        assert 0.5 * before.count() < after.count() <= before.count()
        before = after
    assert pipeline.run(spark, small_dir).select("doc_id").distinct().count() == before.count()
