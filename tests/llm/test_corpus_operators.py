"""Corpus operators against brute force, the libraries and exact round trips, on small made-up rows."""

from __future__ import annotations

import os
import re
import shutil

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from surveyqa.llm import (
    checksums, components, compression_quality, curve_neighbours, language_codes, merge_pieces, near_duplicates,
    quality_cascade, source_mixing, token_records, warc_fixity, weighted_shards,
)

ODD_TEXTS = [
    None, "", " ", "a  b   c", " lead and trail ", "tab\tand\n\n line\r\n", "Ünï 日本語 😀", "x" * 3000, "<s> </s>",
    "don't stop, 12.5%!", "a b　c", "same text here again", "same text here again", "\n \nb",
]
DOCS = "doc_id long, text string, lang string, source string, score double, kept_id int"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, ["a", "b", None][i % 3], 0.5, 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "en", "a", None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def prose(words: str, n: int, seed: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(random.choice(words.split(), n)) + "."


def test_fingerprints_match_the_definition():
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = [*ODD_TEXTS, prose("A b c d", 500, 1)]
    got = near_duplicates.fingerprints([t.encode() if t is not None else None for t in texts])
    assert got.tolist() == [plain(t) for t in texts]


@pytest.mark.parametrize("distance", [1, 2])
def test_linked_groups_equal_brute_force(spark, distance):
    random = np.random.default_rng(distance)
    values = {int(v) for v in random.integers(0, 2**63, 40)} | {0, (1 << 64) - 1}
    centre = int(random.integers(0, 2**63))
    values |= {centre ^ 1 << int(a) ^ 1 << int(b) for a, b in random.integers(0, 64, (150, 2))}
    values |= {v ^ 1 << int(random.integers(0, 64)) for v in list(values)[:20]}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    links = near_duplicates.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_duplicate_groups_of_odd_rows(odd, none):
    groups = near_duplicates.duplicate_groups(odd).collect()
    assert len(groups) == odd.count()
    assert {r.component_id for r in groups if r.fingerprint == 0} == {0}
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 11 in ids and 12 not in ids and None in ids
    assert near_duplicates.keep_one_of_each(none).count() == 0


def test_every_group_keeps_a_document_whatever_its_ids(spark):
    texts = [prose("river stone bridge water field house", 40, seed) for seed in range(6)]
    ids = [1, 1, None, None, None, 2]  # made up: texts that share an id or have none
    rows = [(i, t, None, None, None, None) for i, t in zip(ids, texts)]
    copies = [(9, texts[0], None, None, None, None), (None, texts[2], None, None, None, None), rows[5]]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame([*rows, *copies], DOCS).repartition(3)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, ids))


def test_pieces_match_the_library(odd, none):
    library = sentencepiece.SentencePieceProcessor(model_file=merge_pieces.default_model())
    for row in merge_pieces.encode_documents(odd, decoded="score").collect():
        assert row.ids == library.encode(row.text or "")
        assert row.score_ == library.decode(row.ids)
    assert merge_pieces.encode_documents(none).count() == 0


def test_the_last_stage_gives_ids_and_decoded_text(odd, spark):
    library = sentencepiece.SentencePieceProcessor(model_file=merge_pieces.default_model())
    _, stage = corpus_pipeline.STAGES[-1]
    rows = stage(spark, odd, "").collect()
    assert len(rows) == odd.count() and "text" not in rows[0]
    assert all(row.decoded == library.decode(row.ids) for row in rows)
    assert "a  b   c" in {row.decoded for row in rows}


def test_space_symbols_in_a_text_count_as_spaces():
    with open(merge_pieces.default_model(), "rb") as file:
        encoder = merge_pieces.MergeEncoder(file.read())
    texts = ["a▁ b", "a ▁b", "a▁b", "▁", " ▁", "▁ ", "▁▁ ▁ end", "a▁"]
    assert [list(ids) for ids in encoder.encode(texts)] == encoder.library.encode(texts)


def test_token_records_round_trip(spark, odd, none, tmp_path):
    library = Tokenizer.from_file(token_records.default_tokenizer())
    out = str(tmp_path / "records")
    token_records.write_token_records(odd, out, token_records.default_tokenizer())
    rows = sorted(token_records.read_token_records(spark, out).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd.collect()), key=lambda i: -1 if i is None else i)
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        ids = [*library.encode(text, add_special_tokens=False).ids, token_records.END_ID]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.start, row.n_tokens) == (ids, start, len(ids))
        start += len(ids)
    token_records.write_token_records(none, str(tmp_path / "none"), token_records.default_tokenizer())
    assert token_records.read_token_records(spark, str(tmp_path / "none")).count() == 0


def test_damaged_record_is_refused():
    record = bytearray(token_records.frame([b"abcd"])[0])
    record[13] ^= 1  # made up: one flipped bit
    with pytest.raises(ValueError):
        token_records.unframe([bytes(record)])


def test_checksum_of_a_known_value():
    crc = 0xE3069283  # CRC-32C of "123456789"
    masked = ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    assert checksums.masked_crc32c([b"123456789"]).tolist() == [masked]


def test_repeated_words_match_a_plain_count():
    for seed in range(30):
        words = prose("a b c", 40, seed).split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality_cascade.Measures(" ".join(words).encode()).n_repeat_words == len(covered)


def test_cascade_keeps_prose_and_drops_junk(spark, none):
    good = prose("the river ran over smooth stones while children played near their quiet homes today", 25, 3)
    texts = [good, "too short", "go " * 50, " ".join(f"w{i}###" for i in range(40)), good.upper(), None]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    assert [r.doc_id for r in quality_cascade.keep_good_documents(docs).collect()] == [0]
    judged = quality_cascade.measured_documents(docs, quality_cascade.rule_order(docs)).collect()
    assert [r.doc_id for r in judged if r.kept] == [0]
    assert quality_cascade.keep_good_documents(none).count() == 0


def test_compression_separates_held_out_text(spark, none):
    good, bad = "river stone bridge water field house garden window", "WIN$$$ cash!!! click### deal%%% now&&& free***"
    docs = spark.createDataFrame([(i, prose(bad if i % 4 == 0 else good, 60, i), None, None, None, None) for i in range(400)], DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = compression_quality.fit_quality(docs, labels)
    rows = compression_quality.scored_documents(docs, model).where("held_out").collect()
    assert len(rows) > 50 and all(r.predicted == int(r.doc_id % 4 != 0) for r in rows)
    assert all(0 <= s <= 1 for s in compression_quality.scores([None, b""], model))
    untaught = compression_quality.fit_quality(none, labels.limit(0))
    assert compression_quality.scores([b"any"], untaught) == [0.5]


def test_languages_are_told_apart(spark, odd, none):
    words = {"en": "the house with that which thing", "de": "das haus mit dem welches ding", "xx": "zu uq qiz zuq iqu"}
    rows = [(i, prose(words[lang], 30, i), lang, None, None, None) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_codes.fit_languages(docs)
    found = language_codes.labelled_documents(docs, model).where("held_out").collect()
    assert len(found) > 20 and all(r.lang_pred == rows[r.doc_id][2] for r in found)
    assert [r[0] for r in language_codes.predict([None, "", "12 !?"], model)] == ["und"] * 3
    assert language_codes.labelled_documents(odd, language_codes.fit_languages(none)).count() == odd.count()
    codes = language_codes.code_matrix(9).astype(int)
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= 8


def test_mix_meets_its_targets(spark, odd, none):
    rows = [(i, "w " * (1 + i % 7), None, "abcd"[min(i % 9, 3)], None, None) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    sized = source_mixing.sized_documents(docs)
    plan = {r.source: r for r in source_mixing.mixing_plan(sized).collect()}
    total, sizes = sum(r.source_size for r in plan.values()), {s: r.source_size for s, r in plan.items()}
    targets, open_sources = {}, dict(zip("abcd", (5, 2, 1, 5)))
    while True:  # share out, cap, and share the excess again
        left = total - sum(targets.values())
        shares = {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
        over = [s for s in shares if shares[s] > 3 * sizes[s]]
        if not over:
            targets |= shares
            break
        for s in over:
            targets[s] = 3 * sizes[s]
            del open_sources[s]
    assert {s: pytest.approx(r.target) for s, r in plan.items()} == targets
    taken = source_mixing.sized_documents(source_mixing.mix_documents(docs)).groupBy("source").agg(F.sum("size")).collect()
    assert all(abs(words - targets[s]) <= 7 for s, words in taken)
    assert source_mixing.mix_documents(odd).columns == odd.columns
    assert source_mixing.mix_documents(none).count() == 0


def test_a_source_without_words_gives_nothing_and_spares_the_others(spark):
    rows = [(i, "w " * 5, None, "ac"[i % 2], None, None) for i in range(400)]
    blank = [(1000 + i, [None, "", " \n"][i % 3], None, "b", None, None) for i in range(9)]
    mixed = source_mixing.mix_documents(spark.createDataFrame([*rows, *blank], DOCS))
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(taken) == {"a", "c"} and abs(taken["a"] - 400 * 5 / 6) <= 1 and abs(taken["c"] - 400 / 6) <= 1
    assert source_mixing.mix_documents(spark.createDataFrame(blank, DOCS)).count() == 0


def test_shards_are_balanced_and_growth_moves_rows_only_to_the_new_one(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    both = weighted_shards.with_shard(rows, "doc_id", weighted_shards.even_tree(16))
    both = weighted_shards.with_shard(both, "doc_id", weighted_shards.even_tree(17), "grown")
    assert both.where("grown <> shard and grown <> 16").count() == 0
    counts = [r["count"] for r in both.groupBy("shard").count().collect()]
    assert len(counts) == 16 and max(counts) < 1.3 * min(counts)
    slots = weighted_shards.with_slots(both, "doc_id").groupBy("shard").agg(
        F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.min("slot").alias("low"), F.max("slot").alias("high"))
    assert all(r.n == r.d == r.high + 1 and r.low == 0 for r in slots.collect())


def test_weights_set_the_share_of_a_branch(spark):
    tree = [weighted_shards.Shard(0, 0, 0, 3.0), weighted_shards.Shard(1, 0, 1, 1.0), weighted_shards.Shard(1, 1, 2, 0.0)]
    rows = weighted_shards.with_shard(spark.range(20_000), "id", tree)
    counts = {r.shard: r["count"] for r in rows.groupBy("shard").count().collect()}
    assert set(counts) == {0, 1} and abs(counts[0] / 20_000 - 0.75) < 0.02


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(600, 8)) + 4 * random.normal(size=(20, 8))[np.arange(600) % 20]
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = curve_neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 10):
        near = unit @ unit[q]
        near[q] = -2
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert all(abs(near[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 300
    assert curve_neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    ordered = grid[np.argsort(curve_neighbours.hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_audit_finds_changed_and_cut_off_records(spark, tmp_path):
    pages = spark.createDataFrame(
        [(i, f"http://a.example/{i}", "<p>made up</p>" * i) for i in range(300)] + [(300, None, None)],
        "page_id long, url string, html string").repartition(2)
    first, second = str(tmp_path / "one"), str(tmp_path / "two")
    index = warc_fixity.write_archive(pages, first)
    files = {r.file: bytearray(open(f"{first}/{r.file}", "rb").read()) for r in index.select("file").distinct().collect()}

    def store():
        for name, data in files.items():
            os.makedirs(os.path.dirname(f"{second}/{name}"), exist_ok=True)
            with open(f"{second}/{name}", "wb") as out:
                out.write(data)

    store()
    assert warc_fixity.damaged_records(index, first, second).count() == 0
    rows = sorted(index.collect(), key=lambda r: (r.part, r.number))
    files[rows[5].file][rows[5].offset + 3] ^= 1  # made up: one flipped bit and a cut-off end
    del files[rows[-1].file][rows[-1].offset + 10 :]
    store()
    damaged = warc_fixity.damaged_records(index, first, second).collect()
    assert {r.page_id for r in damaged} == {rows[5].page_id, rows[-1].page_id}


def test_audit_finds_bytes_and_files_beyond_the_records(spark, tmp_path):
    pages = spark.createDataFrame(
        [(i, f"http://a.example/{i}", "<p>made up</p>") for i in range(20)], "page_id long, url string, html string")
    first, second = str(tmp_path / "one"), str(tmp_path / "two")
    index = warc_fixity.write_archive(pages.repartition(2), first)
    shutil.copytree(first, second)
    assert warc_fixity.damaged_records(index, first, second).count() == 0
    name = index.first().file
    size = os.path.getsize(f"{first}/{name}")
    for path in (name, "archive/more.warc.gz"):
        with open(f"{second}/{path}", "ab") as out:
            out.write(b"surplus")  # made up: bytes that no record holds
    damaged = warc_fixity.damaged_records(index, first, second).collect()
    assert {(r.page_id, r.file, r.offset, r.length) for r in damaged} == {
        (None, name, size, None), (None, "archive/more.warc.gz", 0, None)}


def test_languages_survive_texts_without_letters(spark):
    rows = [(i, "das haus mit dem welches ding", "de", None, None, None) for i in range(40)]
    rows += [(i, text, lang, None, None, None) for i, (text, lang) in enumerate(
        [("", "en"), ("12 34", "digits"), ("½ ² ①", "de"), (None, "fr"), ("x", "en")] * 4, 100)]
    docs = spark.createDataFrame(rows, DOCS)
    for partitions in (1, 60):  # with 60, some tasks hold a single text
        model = language_codes.fit_languages(docs.repartition(partitions))
        found = {r.doc_id: r.lang_pred for r in language_codes.labelled_documents(docs, model).collect()}
        assert "digits" not in model.languages and "fr" not in model.languages
        assert {found[i] for i in range(100, 120) if i % 5 != 4} == {"und"} and found[0] == "de"


@pytest.mark.parametrize("encoder", ["pieces", "bytes"])
def test_remembered_words_stay_few_and_short(encoder):
    random = np.random.default_rng(7)
    texts = ["".join(map(chr, random.integers(0x4E00, 0x9000, 2000))) for _ in range(60)]  # no spaces
    texts += ["", " ", " a", "a  b", "the same words", *(prose("one two three é", 9, i) + f" w{i}" for i in range(300))]
    if encoder == "pieces":
        with open(merge_pieces.default_model(), "rb") as file:
            mine = merge_pieces.MergeEncoder(file.read())
        expected = mine.library.encode(texts)
    else:
        with open(token_records.default_tokenizer(), encoding="utf-8") as file:
            mine = token_records.WordTokenizer(file.read())
        expected = [one.ids for one in mine.library.encode_batch(texts, add_special_tokens=False)]
    mine.memory.limit = 50
    for start in range(0, len(texts), 20):
        ids = mine.encode(texts[start : start + 20])
        ids = [np.frombuffer(one, "<i4" if encoder == "pieces" else f"<u{mine.width}").tolist() for one in ids]
        assert ids == expected[start : start + 20]
        for words in (mine.memory.recent, mine.memory.older):
            assert len(words) <= 50 + 4 * 20 and all(len(word) <= 32 and len(found) < 400 for word, found in words.items())


def test_documents_without_words_follow_the_draw_once(spark):
    rows = [(i, "w " * 5, None, "abc"[min(i % 20, 2)], None, None) for i in range(2000)]
    rows += [(5000 + i, None, None, "abc"[i % 3], None, None) for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = {r.source: r for r in source_mixing.mixing_plan(source_mixing.sized_documents(docs)).collect()}
    blank = source_mixing.mix_documents(docs).where("text is null").groupBy("source").count().collect()
    for row in blank:
        share = plan[row.source].target / plan[row.source].source_size
        assert abs(row["count"] / 300 - share) < 0.12, row
    assert plan["a"].target == 3 * plan["a"].source_size and {r.source: r["count"] for r in blank}["a"] == 900


def test_slots_leave_columns_of_any_name_alone(spark):
    rows = spark.createDataFrame(
        [(i % 3 or None, i % 5, i % 2, i) for i in range(60)] + [(1, 1, 1, 1)] * 3, "doc_id long, shard int, block int, start int")
    out = weighted_shards.with_slots(rows, "doc_id")
    assert sorted(map(str, out.drop("slot").collect())) == sorted(map(str, rows.collect()))
    for shard in range(5):
        slots = sorted(r.slot for r in out.where(F.col("shard") == shard).collect())
        assert slots == list(range(len(slots)))
    assert weighted_shards.with_slots(rows.limit(0), "doc_id").count() == 0


def test_audit_of_an_empty_archive_and_of_too_many_records(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    index = warc_fixity.write_archive(none, str(tmp_path / "none"))
    assert warc_fixity.damaged_records(index, str(tmp_path / "none"), str(tmp_path / "none")).count() == 0
    crowded = spark.createDataFrame([(1, 0, "archive/x", 1 << 24, 0, 1)], warc_fixity.INDEX)
    with pytest.raises(Exception, match="write smaller partitions"):
        warc_fixity.hash_tree(crowded, str(tmp_path / "none"))


def test_of_rows_that_repeat_an_id_the_first_stays(spark):
    rows = [(1, "one two three four", None, s, None, None) for s in "abcdef"]
    docs = spark.createDataFrame(rows, DOCS).repartition(4, "source")
    kept = {near_duplicates.keep_one_of_each(docs).first().source for _ in range(3)}
    assert len(kept) == 1


def test_one_common_vector_keeps_the_windows_small(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(6000, 8)) * 0.05 + random.normal(size=(300, 8))[np.arange(6000) % 300]
    vectors[random.random(6000) < 0.35] = vectors[17]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    widths = []
    fit = curve_neighbours.fit_window
    curve_neighbours.fit_window = lambda *args: widths.append(fit(*args)) or widths[-1]
    try:
        found = curve_neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    finally:
        curve_neighbours.fit_window = fit
    assert widths[0] < 1500
    answers: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        answers.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 6000, 10):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        best = np.lexsort((np.arange(6000), -near))[:5].tolist()
        assert len(answers[q]) == 5 and all(abs(near[v] - s) < 1e-9 for v, s in answers[q])
        hits += len({v for v, _ in answers[q]} & set(best))
        if (vectors[q] == vectors[17]).all():
            assert [v for v, _ in answers[q]] == best
    assert hits >= 0.9 * 3000
