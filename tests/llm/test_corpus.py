"""Corpus operations on small made-up tables, against plain Python versions of the same question."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flowgauge.llm import (chat, components, encoding, languages, leaks, mixing, passages, pieces, queries, records, secrets,
                           similar_sets, winnowing)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, class_id string, row string, size string"


def documents(spark, texts, sources=None, langs=None):
    """Documents with columns whose names the operations use themselves."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), len(t or ""), "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(words))


ODD = [(1, None), (2, ""), (3, "   \n"), (4, "a"), (None, "no id"), (5, "é 日本 \U0001f600"), (6, "w " * 30_000)]


# --- near duplicates -------------------------------------------------------------------------------------------------

def brute_classes(texts):
    sets = {}
    for i, text in texts:
        words = (text or "").split()
        sets[i] = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    parent, links = {i: i for i in sets}, {i: set() for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and both / len(sets[a] | sets[b]) >= 0.8:
            old, new = sorted((parent[a], parent[b]))[::-1]
            parent = {i: new if p == old else p for i, p in parent.items()}
            if sets[a] != sets[b]:
                links[a].add(sets[b])
                links[b].add(sets[a])
    return {i: (parent[i], len(links[i])) for i in sets}


@pytest.mark.parametrize("crowded", [400, 5])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(similar_sets, "CROWDED", crowded)
    texts = [(i, prose(i % 40, 60)) for i in range(60)]
    for i in range(60, 100):  # edits of one text, some too many to be alike
        words = prose(7, 60).split()
        for k in range(i % 4):
            words[(i * 7 + k * 13) % 60] = f"edit{i}"
        texts.append((i, " ".join(words)))
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_sets.near_duplicates(documents(spark, texts)).collect()}
    expected = brute_classes(texts)
    assert {i: c for i, (c, _) in found.items()} == {i: c for i, (c, _) in expected.items()}
    # Pairs in buckets that were split again are found with a set probability, the others here without exception.
    lost = [expected[i][1] - n for i, (_, n) in found.items()]
    assert min(lost) == 0 and sum(lost) <= (0 if crowded == 400 else 0.01 * sum(n for _, n in expected.values()))


def test_near_duplicates_of_odd_rows(spark):
    found = {r.doc_id: r for r in similar_sets.near_duplicates(documents(spark, [*ODD, (7, "a"), (4, "a")])).collect()}
    assert all(found[i].class_id == i and found[i].n_copies == 0 for i in (1, 2, 3, 5, 6))
    assert found[7].class_id == 4 and found[7].n_copies == 2 and found[None].class_id is None
    assert similar_sets.near_duplicates(documents(spark, [])).count() == 0


def test_connected_groups_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(101, 100)], "node long, root long")
    assert {r.node: r.root for r in components.connected_groups(edges).collect()} == {**{i: 0 for i in range(1, 51)}, 101: 100}


# --- token records ---------------------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoder_equals_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    draw = random.Random(3)
    texts = ["".join(draw.choice(" \n\tab'1.,é日\x1c") for _ in range(draw.randint(0, 14))) for _ in range(3000)]
    whole = Tokenizer.from_str(tokenizer)
    for text, ids in zip(texts, encoding.TextEncoder(tokenizer, 2).encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_records_round_trip_and_random_access(spark, tmp_path, tokenizer):
    from tokenizers import Tokenizer

    texts = [*ODD, (9, "same"), (9, "same"), (-3, prose(1, 50))]
    folder = f"file://{tmp_path}/records"
    records.write_records(documents(spark, texts), folder, tokenizer, 2, shard_bytes=20_000)
    rows = records.read_records(spark, folder).collect()
    whole = Tokenizer.from_str(tokenizer)
    expected = Counter((-2**63 if i is None else i, tuple(whole.encode(t or "", add_special_tokens=False).ids + [2])) for i, t in texts)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == expected
    number = {r.shard: int(re.search(r"part-(\d+)", r.shard)[1]) for r in rows}
    order = [r.doc_id for r in sorted(rows, key=lambda r: (number[r.shard], r.offset))]
    assert order == sorted(order) and len(number) > 1
    index = records.read_index(spark, folder).orderBy("n_tokens", "doc_id")
    assert sorted((r.doc_id, bytes(r.ids)) for r in records.read_at(index).collect()) == sorted((r.doc_id, bytes(r.ids)) for r in rows)


def test_places_in_the_token_stream(spark, monkeypatch):
    monkeypatch.setattr(records, "BYTES_AT_ONCE", 3_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = [*ODD, (7, prose(1, 900)), (-3, "same"), (-2, "same")]
    found = {r.doc_id: r for r in queries.token_digests(documents(spark, docs)).collect()}
    start = 0
    for doc_id, text in sorted(((-2**63 if i is None else i), t) for i, t in docs):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_damaged_records_are_refused():
    content = records.frame(records.document_data(5, 2, b"\x01\x00"))
    assert records.unframe(content)[1] == len(content)
    for place in (0, 9, 14, len(content) - 3):  # bytes changed on purpose
        with pytest.raises(ValueError):
            records.unframe(content[:place] + bytes([content[place] ^ 1]) + content[place + 1:])


# --- piece counts ----------------------------------------------------------------------------------------------------

def test_piece_counts_match_longest_match(spark):
    draw = random.Random(5)
    vocabulary = [("▁" * draw.randint(0, 1) + "".join(draw.choice("abé") for _ in range(draw.randint(1, 6)))).encode() for _ in range(60)]
    known = {*vocabulary, *(bytes([b]) for b in range(256))}

    def longest_match(word):
        rest, count = ("▁" + word).encode(), 0
        while rest:
            rest = rest[max(n for n in range(1, len(rest) + 1) if rest[:n] in known):]
            count += 1
        return count

    texts = [(i, " ".join("".join(draw.choice("abéz") for _ in range(draw.randint(1, 12))) for _ in range(20))) for i in range(100)]
    found = {r.doc_id: (r.n_words, r.n_pieces) for r in pieces.count_pieces(documents(spark, [*texts, (-1, None)]), vocabulary).collect()}
    assert found == {-1: (0, 0), **{i: (20, sum(map(longest_match, t.split()))) for i, t in texts}}


# --- fingerprints ----------------------------------------------------------------------------------------------------

def test_winnowing_keeps_rightmost_minima_and_finds_shared_passages(spark):
    shared = prose(99, winnowing.GRAM + winnowing.WINDOW - 1)
    texts = [(0, f"{prose(1, 30)} {shared} {prose(2, 9)}"), (1, f"{prose(3, 4)} {shared} {prose(4, 50)}"), *[(i + 10, t) for i, (_, t) in enumerate(ODD)]]
    mark = winnowing.winnow("text")
    rows = {r.doc_id: r for r in documents(spark, texts).select("doc_id", winnowing.hashes(mark).alias("hashes"), winnowing.positions(mark).alias("positions"),
                                                                winnowing.likeness(mark, mark).alias("same")).collect()}
    assert set(rows[0].hashes) & set(rows[1].hashes)
    assert all(r.same == 1.0 for r in rows.values()) and rows[10].hashes == rows[12].hashes == []
    assert all(r.positions == sorted(r.positions) for r in rows.values())
    gaps = np.diff(rows[0].positions)
    assert gaps.max() <= winnowing.WINDOW and rows[0].positions[0] < winnowing.WINDOW
    # Of equal hashes the rightmost in each window is kept, so a repeated word leaves every window's end.
    assert rows[16].positions[0] == winnowing.WINDOW - 1


# --- languages -------------------------------------------------------------------------------------------------------

def test_languages_are_told_apart(spark):
    words = {"aa": ["lomo", "kalu", "mino"], "bb": ["strk", "vrzh", "prst"], "cc": ["éàü", "ôçé", "àéô"]}
    draw = random.Random(2)
    texts = {i: (lang, " ".join(draw.choices(words[lang], k=12))) for i in range(90) for lang in [sorted(words)[i % 3]]}
    docs = documents(spark, [(i, t) for i, (_, t) in texts.items()], langs={i: lang for i, (lang, _) in texts.items()})
    model = languages.learn_languages(docs.filter("doc_id < 60"))
    found = {r.doc_id: r for r in languages.predict_languages(docs.filter("doc_id >= 60").unionByName(documents(spark, [(-1, None), (-2, "12 ;"), (-3, ""), (-4, "½ ²")])), model).collect()}
    assert all(found[i].lang_pred == texts[i][0] and found[i].score > 0.5 for i in range(60, 90))
    assert {found[i].lang_pred for i in (-1, -2, -3)} == {"und"}
    unlearned = languages.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.predict_languages(docs, unlearned).collect()} == {"und"}


# --- chat ------------------------------------------------------------------------------------------------------------

def test_chat_format_is_reversible(spark):
    # Made-up turns that quote the format's own marks.
    marks = ["</turn>", "<\\</turn>", "<\\\\next>", "<turn>assistant<says>", "<", "\\", "", None]
    turns = [(1, i, "user" if i % 5 == 0 else "assistant", m) for i, m in enumerate(marks)] + [(2, None, None, "x"), (2, 0, "assistant", "y"), (2, 0, "assistant", "y")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in made.select("conv_id", "formatted", chat.read_turns(made.formatted).alias("turns"),
                                              chat.read_loss(made.formatted, made.loss_spans).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [(r, t or "") for _, _, r, t in turns[:8]]
    assert read[1].loss == "".join(t or "" for _, _, r, t in turns[:8] if r == "assistant")
    assert [tuple(t) for t in read[2].turns] == [("assistant", "y"), ("assistant", "y"), ("", "x")] and read[2].loss == "yy"
    assert read[2].formatted == "<turn>assistant<says>y<next>y</turn><turn><says>x</turn>"


# --- repeated passages -----------------------------------------------------------------------------------------------

def test_repeated_passages_are_cut_after_the_first_copy(spark):
    passage, line = prose(50, 60), prose(51, 6)
    texts = [(1, f"{prose(1, 40)} {passage} {prose(2, 40)}"), (2, f"{prose(3, 17)} {passage} {prose(4, 20)}"), (3, f"{line} {prose(5, 80)}"), (4, f"{prose(6, 80)} {line}"), *[(i + 10 if i else i, t) for i, t in ODD]]
    docs = documents(spark, texts)
    found = passages.repeated_passages(docs)
    rows = {r.doc_id: r for r in passages.remove_passages(docs, found).collect()}
    assert set(rows) == {2} and rows[2].kept_in == [1]
    removed = len(dict(texts)[2]) - len(rows[2].text)
    assert 0.5 * len(passage) < removed <= len(passage) + 2
    assert rows[2].text.startswith(prose(3, 17)) and rows[2].text.endswith(prose(4, 20))


def test_chunks_after_an_insertion_stay():
    text = prose(8, 400)
    before, after = ({t[a:b].strip() for a, b in zip([0, *passages.chunk_ends(t)], passages.chunk_ends(t))} for t in (text, "new words here " + text))
    assert len(before - after) <= 2 and passages.chunk_ends("") == []


def test_every_passage_is_found_and_cut_whole(spark):
    texts = []
    for i in range(300):  # short words, one of two lengths of passage, the later copy with other line breaks
        draw = random.Random(i)
        own = [" ".join("".join(draw.choices("abcdefghij", k=draw.randint(1, 5))) for _ in range(n)) for n in (51 if i % 2 else 30, 20, 20, 20, 20)]
        texts += [(i, f"{own[1]}Q {own[0]} Q{own[2]}"), (i + 1000, f"{own[3]}R {own[0].replace(' ', chr(10), 3)} R{own[4]}")]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in passages.remove_passages(docs, passages.repeated_passages(docs, 30)).collect()}
    assert set(rows) == {i + 1000 for i in range(300)}
    assert all(r.kept_in == [i - 1000] and r.text.count(" ") == 39 and "R R" in r.text for i, r in rows.items())


def test_removed_words_are_those_of_long_repeats(spark):
    draw = random.Random(9)
    shared = [prose(i, 45 + i).split() for i in range(12)]  # passages of 45 to 56 words
    texts = []
    for i in range(60):
        words = []
        for part in draw.sample(shared, 2):
            words += [*prose(draw.random(), 8).split(), *part[draw.randint(0, 2):]]
        texts.append((i, " ".join(words)))
    seen, expected = set(), {}
    for i, text in texts:
        words, covered = text.split(), set()
        runs = [tuple(words[k:k + 51]) for k in range(len(words) - 50)]
        covered.update(w for k, run in enumerate(runs) if run in seen for w in range(k, k + 51))
        seen.update(runs)
        if covered:
            expected[i] = [w for k, w in enumerate(words) if k not in covered]
    docs = documents(spark, texts)
    found = {r.doc_id: r.text.split() for r in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()}
    assert found == expected and len(expected) > 20


def test_repeats_inside_a_document_and_whole_copies(spark):
    passage, row = prose(50, 60), "w " * 500
    texts = [(1, f"{passage} {prose(1, 20)} {passage}"), (2, row), (3, row), (4, prose(2, 60)), (5, prose(2, 60)), (5, prose(2, 60)), (6, "short"), (7, "short")]
    docs = documents(spark, texts)
    rows = [(r.doc_id, r.text, r.kept_in) for r in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()]
    assert sorted(rows) == [(1, f"{passage} {prose(1, 20)}", [1]), (3, "", [2]), (5, "", [4]), (5, "", [4])]


# --- secrets ---------------------------------------------------------------------------------------------------------

def test_secrets_and_their_owners(spark):
    # Made-up credentials.
    example, live = "Example0Example0Example0Ex", "q7Xk29LmPz81RtVb64NwYc53"
    texts = [(i, f"see {example}") for i in range(5)] + [(5, f"x {live} AKIA{'Z9' * 8}"), (6, "password = 'abc' Token:\"abcdef-1\" " + "0af" * 8), (7, None), (8, "")]
    rows = {r.doc_id: r for r in secrets.secret_report(secrets.scan_secrets(documents(spark, texts, sources={i: f"s{i}" for i in range(7)}))).collect()}
    assert len(rows) == 9 and all(rows[i].spans == "" and rows[i].n_copied == 1 for i in range(5))
    assert rows[5].spans == "opaque:2:26,access:27:47" and rows[5].n_access == 1
    assert (rows[6].n_assign, rows[6].n_hex) == (1, 1) and rows[6].spans == "assign:17:32,hex:34:58"
    assert rows[7].spans == rows[8].spans == ""


# --- benchmark leaks -------------------------------------------------------------------------------------------------

def test_fewest_edits_matches_dynamic_programming():
    draw = random.Random(1)
    for _ in range(300):
        item, text = ("".join(draw.choice("abc") for _ in range(draw.randint(low, 12))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            row, old = [i], row
            for j, b in enumerate(text, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (a != b)))
        assert leaks.fewest_edits(item, text) == min(row)


def test_leaks_within_the_error_budget_are_found(spark):
    item = prose(70, 40)
    edited = item[:50] + "#x" + item[52:120] + item[123:]
    far = " ".join(w if i % 3 else "other" for i, w in enumerate(item.split()))
    texts = [(100, f"{prose(1, 9)} {item.upper()}, {prose(2, 9)}"), (101, f"{prose(3, 9)} {edited} {prose(4, 9)}"), (102, far), *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in leaks.find_leaks(documents(spark, texts), items).collect()}
    assert set(found) == {(100, 7), (101, 7)} and found[100, 7] == 0 < found[101, 7] <= 6
    assert leaks.find_leaks(documents(spark, texts), items.limit(0)).count() == 0


def test_short_items_are_whole_words(spark):
    texts = [(1, "The departure"), (2, "An art."), (2, "art"), (3, "artful part")]
    items = spark.createDataFrame([(7, "Art!")], "item_id long, text string")
    assert sorted(r.doc_id for r in leaks.find_leaks(documents(spark, texts), items).collect()) == [2, 2]


# --- source mix ------------------------------------------------------------------------------------------------------

def test_mix_reaches_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 50)
    draw = random.Random(4)
    texts = [(i, "w " * draw.randint(0, 9) if i % 50 else None) for i in range(1200)]
    source = {i: None if i % 10 == 0 else "a" if i % 3 else "b" for i in range(1200)}
    docs = documents(spark, texts, sources=source)
    sizes = docs.select("doc_id", "source", mixing.count_words(docs.text).alias("size"))
    plan = mixing.mix_sources(sizes, mixing.cycling_weights(docs, [5.0, 2.0, 1.0]))
    rows = plan.collect()
    size = {i: len((t or "").split()) for i, t in texts}
    total = {s: sum(size[i] for i in size if source[i] == s) for s in ("a", "b", None)}
    wanted, left, free = {}, 1.5 * sum(total.values()), {"a": 5, "b": 2, None: 1}
    while free:  # hand out by weight, stop full sources, share their rest again
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in free if share[s] >= 2 * total[s]]
        wanted |= {s: 2 * total[s] for s in full} if full else share
        left -= sum(2 * total[s] for s in full)
        free = {s: w for s, w in free.items() if s not in full} if full else {}
    assert all(abs(r.target - wanted[r.source]) < 1e-6 and r["size"] == size[r.doc_id] and r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    taken = {s: sum(r.taken for r in rows if r.source == s) for s in total}
    assert len(rows) == 1200 and all(abs(taken[s] - wanted[s]) <= 9 for s in total)
    assert [tuple(r) for r in rows] == [tuple(r) for r in mixing.mix_sources(sizes.repartition(5), mixing.cycling_weights(docs, [5.0, 2.0, 1.0])).collect()]
    mixed = Counter(r.doc_id for r in mixing.mixed_documents(docs, plan, "doc_id").collect())
    assert mixed == Counter({r.doc_id: r.copies for r in rows if r.copies})
    assert mixing.mix_sources(sizes.limit(0), mixing.cycling_weights(docs, [1.0])).count() == 0


# --- pipeline --------------------------------------------------------------------------------------------------------

def test_texts_without_any_language_label_stay(spark):
    texts = [(1, prose(1, 20)), (2, None), (3, "12 ;"), (4, "é"), (5, "")]
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, documents(spark, texts), "").collect()} == {1, 4}


def test_one_row_of_each_class_stays(spark):
    texts = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 60)), (3, prose(2, 60)), (3, prose(3, 60)), (4, prose(3, 60)),
             (5, prose(2, 60)), (None, prose(4, 60)), (6, prose(4, 60)), (7, None), (7, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(spark, texts), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(1, prose(1, 60)), (3, prose(2, 60)), (3, prose(3, 60)), (6, prose(4, 60)), (7, None), (7, None)])


def test_pipeline_from_documents_to_records(spark, tmp_path):
    # Made up: rows that share an id or have none, copies, a leaked item, texts without letters.
    item = prose(70, 40)
    rows = [(i, prose(i, 30 + i), "en", f"s{i % 3}", 1, "a", "b", "c") for i in range(40)]
    rows += [(5, prose(5, 35), "en", "s1", 1, "a", "b", "c"), (6, prose(500, 50), "en", "s1", 1, "a", "b", "c"), (None, prose(501, 50), None, None, 1, "a", "b", "c"),
             (90, f"see {item} there", "en", "s1", 1, "a", "b", "c"), (91, "12 ; 3", "en", "s1", 1, "a", "b", "c"), (92, None, "en", "s1", 1, "a", "b", "c"), (6, "...", "en", "s1", 1, "a", "b", "c")]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("row", "_row")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept, stages = docs, dict(corpus_pipeline.STAGES)
    for name, gone in (("language ID", 3), ("near duplicates", 1), ("benchmark decontamination", 1)):
        kept, before = stages[name](spark, kept, str(tmp_path)), kept.count()
        kept.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns == docs.columns and before - kept.count() == gone
    assert kept.filter("_row = 'b'").count() == 42 and kept.filter("doc_id is null").count() == 1 and kept.filter("doc_id = 6").count() == 2
    mixed = stages["source mix"](spark, kept, str(tmp_path))
    words = {r.text: len(r.text.split()) for r in kept.collect()}
    taken = [r.text for r in mixed.collect()]
    assert mixed.columns == docs.columns and abs(sum(map(words.get, taken)) - 1.5 * sum(words.values())) <= 4 * 35
    assert max(Counter(taken).values()) == 2
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == len(taken) and {"doc_id", "start", "n_tokens", "ids_crc32"} <= set(result.columns)
