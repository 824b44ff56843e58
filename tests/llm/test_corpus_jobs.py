"""Corpus jobs against plain Python on small made-up documents with nulls, repeats and odd texts."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from campuslake.llm import decontamination, language_model, license_scan, line_copies, near_duplicates
from campuslake.llm import packing, quality_rules, rans, sharding, token_counts, token_files
from campuslake.llm.storage import RunTables

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, rank string, words string"


def _texts():
    """Invented texts: random sentences, exact and near copies, repeated lines, and edge cases."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 7)))
    lines = lambda n: [" ".join(word() for _ in range(rng.randint(3, 25))) + "." for _ in range(n)]
    texts = ["\n".join(lines(rng.randint(1, 8))) for _ in range(40)]
    base = " ".join(lines(12)).split(" ")
    texts += [" ".join(base)] * 3
    for changes in (1, 1, 2, 5):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    shared = "this very line is found in many texts of the corpus"
    texts += [f"{shared}\n{line}\n{shared.replace('many', 'most')}" for line in lines(5)]
    texts += [None, "", " \n\t", "one", "two  spaces  here", "é ñ 日本 語", "### $$$ " * 30, "again and again " * 400]
    return texts


@pytest.fixture(scope="module")
def rows():
    made = [(i * 7 % 1009, text, None, None if i % 11 == 0 else f"s{i % 3}", None, 5, "x", None) for i, text in enumerate(_texts())]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return (text or "").encode().lower().split()


def _apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return 2
    lead = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    tail = next((i for i, (x, y) in enumerate(zip(a[::-1], b[::-1])) if x != y), min(len(a), len(b)))
    return 0 if a == b else 1 if lead + tail >= max(len(a), len(b)) - 1 else 2


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {r[0]: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := _words(r[1])) else set() for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_pipeline_drops_near_copies_from_four_fifths_overlap(spark):
    words = [f"w{i}" for i in range(104)]
    # 100 windows each, of which 90 are shared: 90 of 110, or 82 percent.
    texts = [(1, " ".join(words)), (2, " ".join(words[10:] + [f"v{i}" for i in range(10)]))]
    kept = corpus_pipeline.near_dedup(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert [r.doc_id for r in kept.collect()] == [1]
    for percent in (80, 85):
        assert (1 - (percent / 100) ** near_duplicates.ROWS) ** near_duplicates.bands_for(percent) <= 1e-6


def test_copied_lines_match_all_pairs(docs, rows):
    lines = sorted(((r[0], n), w) for r in rows for n, line in enumerate((r[1] or "").split("\n")) if len(w := _words(line)) >= 5)
    want = {at for k, (at, w) in enumerate(lines) if any(_apart(w, v) <= 1 for _, v in lines[:k])}
    assert want and {(r.doc_id, r.line_no) for r in line_copies.copied_lines(docs).collect()} == want
    assert line_copies.drop_copied_lines(docs).columns == docs.columns


def test_short_lines_are_copies_only_word_for_word(spark):
    texts = [(1, "All rights reserved.\nOne\n\na b c d"), (2, "all  rights reserved.\na b c e\n\none"), (3, "All rights reserved.\nAll rights")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r.doc_id, r.line_no, r.first_doc_id, r.first_line_no, r.edits) for r in line_copies.copied_lines(docs).collect()}
    assert found == {(2, 0, 1, 0, 0), (2, 3, 1, 1, 0), (3, 0, 1, 0, 0)}
    assert {r.doc_id: r.text for r in line_copies.drop_copied_lines(docs).collect()} == {1: texts[0][1], 2: "a b c e\n", 3: "All rights"}


def test_quality_measurements(docs, rows):
    text = {r[0]: r[1] or "" for r in rows}
    for r in quality_rules.rule_ledger(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id])
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {p for i, w in enumerate(windows) if seen[w] > 1 for p in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality_rules.drop_low_quality(docs).columns == docs.columns


def test_shards_are_even_and_hold_each_source_in_proportion(docs, rows):
    placed = sharding.interleaved_shards(docs, shards=4, slices=16).collect()
    sizes, sources = Counter(r.shard for r in placed), Counter(r[3] for r in rows)
    assert len(placed) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in sizes.items())
    share = Counter((r.shard, r.source) for r in placed)
    assert all(abs(share[s, q] - n / 4) <= 2 for s in sizes for q, n in sources.items())


def test_token_jobs_agree_with_the_tokenizer(spark, docs, rows, scratch_dir):
    from tokenizers import Tokenizer

    ids = lambda path, end: {r[0]: Tokenizer.from_file(path).encode(r[1] or "", add_special_tokens=False).ids + end for r in rows}
    crc = lambda values: zlib.crc32(np.array(values, dtype="<u4").tobytes())

    plain = ids(BYTE_BPE, [])
    for _ in ("counted", "from the cache"):
        counted = token_counts.token_counts(docs, BYTE_BPE, f"{scratch_dir}/cache", limit=50).collect()
        assert {r.doc_id: (r.n_tokens, r.over_limit) for r in counted} == {i: (len(v), len(v) > 50) for i, v in plain.items()}

    pieces = packing.packed_sequences(docs, BYTE_BPE, capacity=256).collect()
    filled = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id] and crc((plain[r.doc_id] + [0])[r.start : r.start + r.length]) == r.ids_crc32
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 256 and sum(filled.values()) == sum(len(v) + 1 for v in plain.values())
    assert len(filled) <= 1.1 * sum(filled.values()) / 256 + 1

    token_files.write_token_file(docs, WORD_BPE, f"{scratch_dir}/ids")
    start, want = 0, {}
    for doc, values in sorted(ids(WORD_BPE, [2]).items()):
        want[doc] = (start, len(values), crc(values))
        start += len(values)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_file(spark, f"{scratch_dir}/ids").collect()} == want


def test_coder_decodes_parts_and_notices_damage():
    ids = np.random.default_rng(1).zipf(1.4, rans.CHECKPOINT + 5000).clip(0, 900)
    coder = rans.Coder(rans.scaled_frequencies(np.bincount(ids)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all() and (coder.decode(block, part=1) == ids[rans.CHECKPOINT :]).all()
    with pytest.raises(ValueError):
        coder.decode(block[:-4000] + bytes(4000))


def test_scores_leave_out_the_document_itself(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (2, "a b c"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.backoff_scores(docs, order=2).collect()}
    # Elsewhere: a, b and "a b" once each among 4 other words for text 2; c is new and backs off.
    want = np.log(2 / 4) + np.log(2 / 2) + np.log(0.4) + np.log(0.5 / 4)
    assert got[2].log_score == pytest.approx(want) and (got[2].n_words, got[2].n_seen) == (3, 1)
    assert (got[3].n_words, got[3].log_score, got[3].mean_log_score) == (0, 0.0, None)


def _plain_scores(texts, order):
    """Stupid backoff by counting, for each document, the n-grams of all others."""
    words = [[w.lower() for w in (t or "").split()] for t in texts]
    grams = [Counter(tuple(ws[i : i + n]) for n in range(1, order + 1) for i in range(len(ws) - n + 1)) for ws in words]
    total = sum(grams, Counter())
    for ws, own in zip(words, grams):
        others, score, full = max(sum(map(len, words)) - len(ws), 1), 0.0, 0
        for i in range(len(ws)):
            backed = 0.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(ws[i - n + 1 : i + 1])
                rest = total[gram] - own[gram]
                if n == 1:
                    score += backed + np.log(max(rest, 0.5) / others)
                elif rest:
                    score += backed + np.log(rest / (total[gram[:-1]] - own[gram[:-1]]))
                    full += n == order
                    break
                else:
                    backed += np.log(0.4)
        yield len(ws), full, pytest.approx(score)


@pytest.mark.parametrize("order, block_words", [(2, 1 << 19), (3, 40), (4, 1)])
def test_scores_equal_plain_counts(spark, order, block_words):
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(list("abcdefgH"), draw.integers(0, 30))) for _ in range(60)] + [None, "", "a", "only here", "a b c", "a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_seen, r.log_score) for r in language_model.backoff_scores(docs, order, block_words=block_words).collect()}
    assert got == dict(enumerate(_plain_scores(texts, order)))


def test_scores_keep_small_tables(spark):
    """Counts are kept as lists for each block, not as one row for each n-gram."""
    draw = np.random.default_rng(6)
    texts = [" ".join(f"w{n}" for n in draw.zipf(1.3, 1000) % 5000) for _ in range(300)]
    tables = RunTables(spark)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert language_model.backoff_scores(docs, tables=tables, block_words=20_000).count() == 300
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.root)
    kept = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    assert kept < 1.5 * sum(map(len, texts)), kept / sum(map(len, texts))


def test_scores_tell_word_order_beyond_neighbours(spark):
    docs = spark.createDataFrame([(1, "a b c x b d"), (2, "a b c"), (3, "a b d")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.backoff_scores(docs).collect()}
    # Elsewhere "a b c" occurs once after two "a b"; "a b d" never, so "b d" once after three "b" counts.
    assert got[2].log_score == pytest.approx(np.log(2 / 9) + np.log(2 / 2) + np.log(1 / 2)) and got[2].n_seen == 1
    assert got[3].log_score == pytest.approx(np.log(2 / 9) + np.log(2 / 2) + np.log(0.4 * 1 / 3)) and got[3].n_seen == 0


def test_leaks_found_with_other_numbers_and_names(spark):
    item = "A train leaves London at 8 with 50 kg of coal and meets Bob after 12 hours in the valley near London again."
    moved = item.replace("London", "Boston").replace("50", "70").replace("Bob", "Anna")
    mixed = item.replace("London", "Boston", 1)
    docs = spark.createDataFrame([(1, f"Before it. {item} After."), (2, moved), (3, mixed), (4, "Nothing of it."), (5, None)], "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(9, item), (None, "x"), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.n_changed > 0) for r in found.collect()} == {(1, 9, False), (2, 9, True)}


def test_leaks_found_with_longer_names_and_words_added_or_left_out(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    words[20], words[40] = "Boston", "Paris"
    item = " ".join(words)
    renamed = item.replace("Boston", "New York").replace("Paris", "Rio Grande City")
    moved = " ".join(words[:18] + ["so", "then"] + words[18:38] + words[39:])
    other = " ".join(words[:15] + ["x"] * 400 + words[45:])
    docs = spark.createDataFrame([(1, renamed), (2, moved), (3, other), (4, "### $$$")], "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {(r.doc_id, r.n_slots, r.n_changed) for r in found.collect()} == {(1, 2, 2), (2, 2, 0)}


def test_leaks_of_items_without_a_template_are_found_word_for_word(spark):
    items = [(1, "What is 12 plus 30?"), (2, "Add 3 kg 4 kg 5 kg 6 kg 7 kg 8 kg 9 kg"), (3, "")]
    texts = [(1, "He asked: what is 12 plus 30? Nobody knew."), (2, "What is 12 plus 31?"), (3, f"First {items[1][1]}."), (4, items[1][1].replace("6", "2"))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1.0, 0, 0), (3, 2, 1.0, 0, 0)}


def test_license_notices_are_named(spark, docs):
    lines = {1: "Released under the MIT License.", 2: "Licensed under CC BY-NC 4.0.", 3: "A plain line about trains and rain."}
    more = spark.createDataFrame([(i, f"first line\n{line}") for i, line in lines.items()], "doc_id long, text string")
    found = license_scan.license_notices(more, license_scan.train_classifier(docs))
    assert {(r.doc_id, r.paragraph, r.family) for r in found.collect()} == {(1, 1, "mit"), (2, 1, "cc-by-nc")}


def test_license_notices_of_other_licences_are_not_taken_for_known_ones(spark, docs):
    lines = {
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "Licensed under CC BY 4.0.": "cc-by",
        "Licensed under CC BY-NC-SA 4.0.": "unknown",
        "Licensed under the Mozilla Public License, Version 2.0.": "mpl",
        "Licensed under the Eclipse Public License, Version 2.0.": "unknown",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Released under the ISC License.": "isc",
        "Licensed under CC0 1.0.": "cc0",
    }
    more = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = license_scan.license_notices(more, license_scan.train_classifier(docs))
    assert {r.doc_id: r.family for r in found.collect()} == dict(enumerate(lines.values()))


def test_empty_tables_give_empty_results(spark, docs, scratch_dir):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert line_copies.copied_lines(none).count() == 0
    assert sharding.interleaved_shards(none).count() == 0
    assert language_model.backoff_scores(none).count() == 0
    assert packing.packed_sequences(none, BYTE_BPE).count() == 0
    assert token_counts.token_counts(none, BYTE_BPE, f"{scratch_dir}/none").count() == 0
    token_files.write_token_file(none, WORD_BPE, f"{scratch_dir}/empty")
    assert token_files.read_token_file(spark, f"{scratch_dir}/empty").count() == 0
    assert decontamination.benchmark_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert license_scan.license_notices(none).count() == 0
