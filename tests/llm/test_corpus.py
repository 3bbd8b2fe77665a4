"""The corpus operators on small invented texts, with nulls, empty texts,
ties, repeated rows, empty tables and columns whose names clash."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ticksmith.llm import passages, toxicity
from ticksmith.llm.decontaminate import benchmark_leaks
from ticksmith.llm.encoders import load_encoder, vocabulary_path
from ticksmith.llm.exact_dedup import drop_exact_copies, exact_groups
from ticksmith.llm.language_id import detect_language
from ticksmith.llm.near_dedup import near_duplicate_groups
from ticksmith.llm.packing import pack_documents, piece_lengths, read_by_length, write_by_length
from ticksmith.llm.quality import quality_scores
from ticksmith.llm.token_counts import encode_long, token_counts
from ticksmith.llm.toxicity import TermAutomaton, toxicity_scores
from ticksmith.llm.warc_archive import read_archive, write_archive
from ticksmith.llm.words import Words

VOCABULARY = "byte_bpe_50k.tiktoken"


def _text(seed: int, words: int) -> str:
    """Invented prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "se", "né"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def _docs(spark, texts):
    """Documents with extra columns named like those of results."""
    rows = [(i, t, "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score int, digest string")


def test_exact_groups(spark):
    docs = _docs(spark, ["a b", "ab", " a\tb ", None, "", "c", "a b"])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_groups(docs).collect()}
    assert got == {0: (2, 3, False), 1: (2, 3, False), 2: (2, 3, True), 3: (3, 2, True), 4: (3, 2, False),
                   5: (5, 1, True), 6: (6, 1, True)}
    assert sorted(r.doc_id for r in drop_exact_copies(docs).collect()) == [2, 3, 5, 6]
    assert sorted(r.doc_id for r in drop_exact_copies(docs.union(docs)).collect()) == [2, 3, 5, 6]
    assert exact_groups(docs.limit(0)).count() == 0


def test_spliced_tokens_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    encoder = load_encoder(vocabulary_path(VOCABULARY))
    whole = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t ", "don't", "é", "x1", "<|endoftext|>", "日本", "!!", "　", "word", "\x1c"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 120)))
        want = whole.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == want
        assert encode_long(encoder, text, chunk=rng.randint(5, 40), overlap=rng.randint(1, 9)).tolist() == want


def test_counts_and_pieces_cover_every_token(spark):
    texts = ["", None, "one two", _text(1, 3000)]
    docs = _docs(spark, texts)
    counts = {r.doc_id: r for r in token_counts(docs, vocabulary_path(VOCABULARY)).collect()}
    assert (counts[0].n_tokens, counts[1].n_bytes, counts[3].over_limit) == (0, 0, True)
    pieces = pack_documents(docs, vocabulary_path(VOCABULARY)).orderBy("doc_id", "start").collect()
    encoder = load_encoder(vocabulary_path(VOCABULARY))
    for i, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == i]
        ids = np.frombuffer(b"".join(bytes(p.tokens) for p in own), "<u4").tolist()
        assert ids == [*encoder.encode(text or "").tolist(), 1]
        assert [p.length for p in own] == piece_lengths(counts[i].n_tokens + 1)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert piece_lengths(4099) == [2048, 2048, 2, 1]


def test_sequences_lie_in_buckets_of_one_length(spark, scratch):
    pieces = pack_documents(_docs(spark, [_text(i, 20 * i) for i in range(6)]), vocabulary_path(VOCABULARY)).checkpoint()
    write_by_length(pieces, f"{scratch}/a")
    back = read_by_length(spark, f"{scratch}/a")
    assert back.columns == pieces.columns and back.exceptAll(pieces).count() == 0 and back.count() == pieces.count()
    assert {r.length for r in read_by_length(spark, f"{scratch}/a", 8).collect()} == {8}
    write_by_length(pieces.limit(0), f"{scratch}/b")
    assert read_by_length(spark, f"{scratch}/b").count() == 0


def test_near_duplicates_join_through_chains_of_links(spark):
    words = _text(5, 200).split()
    changed = [*words[:50], "changed", *words[51:]]
    twice = [*changed[:150], "again", *changed[151:]]
    texts = [" ".join(words), " ".join(changed), " ".join(twice), _text(6, 200), None, "", " ".join(words), "short", "short"]
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(_docs(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 0, 7: 7, 8: 7}
    assert near_duplicate_groups(_docs(spark, texts).limit(0)).count() == 0


def test_benchmark_leaks(spark):
    items = [_text(20 + i, 30) + ". " + _text(50 + i, 8) + "." for i in range(20)]
    half = items[4][: len(items[4]) // 2]
    texts = [_text(1, 300), _text(2, 200) + " " + items[3].upper() + " " + _text(3, 90), half, items[7], None, ""]
    table = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(_docs(spark, texts), table).collect()}
    assert got == {(1, 3), (3, 7)}
    assert benchmark_leaks(_docs(spark, texts), table.limit(0)).count() == 0


def test_benchmark_leaks_with_changed_words(spark):
    items = [_text(120 + i, 30) + ". " + _text(150 + i, 4) + "." for i in range(20)]
    changes = [(5,), (15,), (32,), (8, 20), (12, 31), (3, 33)]
    texts = []
    for i, places in enumerate(changes):
        words = items[i].split()
        for k in places:
            words[k] = "changed." if words[k].endswith(".") else "changed"
        texts.append(f"{_text(180 + i, 50)} {' '.join(words)} {_text(190 + i, 40)}")
    # The question alone, with another answer.
    texts.append(" ".join([*items[9].split()[:30], _text(199, 40)]))
    table = spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(_docs(spark, texts), table).collect()}
    assert got == {(i, i) for i in range(len(changes))}


def test_a_copied_question_alone_is_no_leak(spark):
    # Invented questions with answers of one to four words.
    answers = ["la.", "la seine.", "la belle seine.", "la belle seine coule."]
    questions = [_text(300 + i, 14) + "? " for i in range(4)]
    items = [q + a for q, a in zip(questions, answers)]
    other = " so la la " + _text(320, 20) + " seine la " + _text(321, 20)
    texts = [_text(330 + i, 30) + ". " + q + other for i, q in enumerate(questions)]
    texts += [_text(340 + i, 30) + ". " + item + " " + _text(350 + i, 20) for i, item in enumerate(items)]
    # The last word of the question is another one.
    texts += [_text(360, 30) + " " + questions[1].rsplit(" ", 2)[0] + " changed? " + answers[1]]
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(_docs(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id int, text string")).collect()}
    assert got == {(4, 0), (5, 1), (6, 2), (7, 3), (8, 1)}


def test_shared_passages(spark):
    passage = _text(9, 70).split()
    edited = [*passage[:30], "edited", *passage[31:]]
    texts = [_text(1, 80) + " " + " ".join(passage) + " " + _text(2, 60), _text(3, 200),
             _text(4, 33) + " " + " ".join(edited) + " " + _text(5, 20), None, "", " ".join(passage[:30])]
    got = {r.doc_id: r for r in passages.shared_passages(_docs(spark, texts)).collect()}
    assert set(got) == {0, 2}
    assert (got[0].start_word, got[0].other_id, got[2].start_word) == (80, 2, 33)
    assert got[2].words == 70 and got[2].identity == pytest.approx(69 / 70)


def test_passages_around_different_text_are_judged_alone(spark):
    head, foot = _text(70, 60), _text(71, 60)
    texts = [" ".join([head, _text(72, 100), foot]), " ".join([head, _text(73, 100), foot])]
    got = sorted((r.doc_id, r.start_word, r.words) for r in passages.shared_passages(_docs(spark, texts)).collect())
    assert got == [(0, 0, 60), (0, 160, 60), (1, 0, 60), (1, 160, 60)]
    # Parts that are too short alone still make one passage.
    parts = [_text(74, 30), _text(75, 30)]
    texts = [f"{parts[0]} {_text(76, 8)} {parts[1]}", f"{parts[0]} {_text(77, 8)} {parts[1]}"]
    got = passages.shared_passages(_docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.words) for r in got) == [(0, 68), (1, 68)]


def test_passages_that_repeat_themselves(spark):
    line, parts = _text(80, 9), [_text(81 + i, 20) for i in range(3)]
    passage = " ".join(parts)
    # The parts of the passage also stand alone before it, in another order.
    apart = " ".join([parts[2], _text(85, 30), parts[1], _text(86, 30), parts[0], _text(87, 30)])
    texts = [_text(88, 40) + f" {line}" * 7, _text(89, 20) + f" {line}" * 7, "la " * 60, _text(90, 9) + " la" * 60,
             f"{apart} {passage}", f"{_text(91, 15)} {passage}"]
    got = {(r.doc_id, r.start_word, r.words) for r in passages.shared_passages(_docs(spark, texts)).collect()}
    assert got == {(0, 40, 63), (1, 20, 63), (2, 0, 60), (3, 9, 60), (4, 150, 60), (5, 15, 60)}


def test_a_passage_whose_halves_have_other_first_holders(spark):
    halves = [_text(100, 30), _text(101, 30)]
    texts = [f"{_text(102, 30)} {halves[0]}", f"{halves[1]} {_text(103, 30)}", f"{_text(104, 20)} {' '.join(halves)}",
             f"{' '.join(halves)} {_text(105, 20)}", f"{_text(106, 10)} {' '.join(halves)} {_text(107, 20)}",
             f"{_text(108, 30)} {halves[0]}", f"{halves[1]} {_text(109, 30)}"]
    got = {(r.doc_id, r.start_word, r.words) for r in passages.shared_passages(_docs(spark, texts)).collect()}
    assert got == {(2, 20, 60), (3, 0, 60), (4, 10, 60)}


def _edited(text: str, seed: int, edits: int) -> str:
    """Invented changes: words replaced, left out or added."""
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k : k + rng.randint(0, 1)] = [f"edit{rng.randrange(999)}"][: rng.randint(0, 1) or 1]
    return " ".join(words)


def test_edited_passages_whose_parts_occur_in_earlier_documents(spark):
    """Most documents with an edited passage are found, though no earlier
    document holds more than 20 words of it."""
    texts, holders = [], {}
    for n in range(40):
        passage = _text(2000 + n, 120)
        words = passage.split()
        texts += [f"{_text(3000 + 10 * n + k, 40)} {' '.join(words[20 * k : 20 * k + 20])} {_text(4000 + 10 * n + k, 40)}" for k in range(6)]
        for k in range(2):
            holders[len(texts)] = n
            texts.append(f"{_text(5000 + 2 * n + k, 30 + k)} {_edited(passage, 10 * n + k, 3)} {_text(6000 + 2 * n + k, 30)}")
    got = {r.doc_id: r.other_id for r in passages.shared_passages(_docs(spark, texts)).collect()}
    assert set(got) <= set(holders) and all(holders[a] == holders[b] for a, b in got.items())
    assert len(got) >= 0.9 * len(holders)


def test_passages_of_many_and_repeated_documents_are_reported_once(spark):
    passage = _text(700, 80)
    texts = [f"{_text(710 + i, 20)} {passage} {_text(730 + i, 20)}" for i in range(12)]
    docs = _docs(spark, texts)
    got = sorted((r.doc_id, r.start_word, r.words) for r in passages.shared_passages(docs.union(docs)).collect())
    assert got == [(i, 20, 80) for i in range(12)]
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_common_words_equal_a_full_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 9))) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert passages.common_words(a, b) == table[-1][-1]


def test_automaton_equals_edit_distance():
    def near(a, b):
        letters = set(a + b)
        return b in {a, *(a[:i] + a[i + 1 :] for i in range(len(a))), *(a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters),
                     *(a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters)}

    rng = random.Random(2)
    terms = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(3, 7))) for _ in range(12)})
    automaton = TermAutomaton(terms)
    tried = sorted({"".join(rng.choice("abéx") for _ in range(rng.randint(1, 8))) for _ in range(3000)})
    which, found = automaton.hits(Words(pa.array([" ".join(tried)])))
    got = {tried[w]: f & 1 for w, f in zip(which, found)}
    want = {w: w not in terms for w in tried
            if w in terms or any(near(t, w) for t in terms if len(t) >= toxicity.MIN_FUZZY_LETTERS)}
    assert got == want


def _labelled(spark, column, texts_of):
    rows = [(i, texts_of(i), i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, label) for i, _, label in rows] + [(1000, None)], f"doc_id long, {column} int")


def test_classifiers_on_held_out_rows(spark):
    # Made-up rude words and made-up junk.
    docs, labels = _labelled(spark, "toxic", lambda i: _text(i, 40) + (" you grobnak" if i % 2 else ""))
    got = toxicity_scores(docs, labels).collect()
    assert len(got) == 402 and all(r.predicted == r.doc_id % 2 for r in got if r.held_out and r.doc_id < 1000)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert toxicity_scores(docs, labels.limit(0)).count() == 402

    docs, labels = _labelled(spark, "quality", lambda i: _text(i, 40) if i % 2 else _text(i, 40).replace(" ", "### "))
    got = quality_scores(docs, labels).collect()
    assert len(got) == 402 and all(r.predicted == r.doc_id % 2 for r in got if r.held_out and r.doc_id < 1000)
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_lexicon_keeps_every_term_with_evidence(spark):
    # Made-up rude words.
    rude = ["grob" + "".join("aeioubdfgk"[int(c)] for c in f"{k:03}") for k in range(700)]
    rows = [(" ".join(rude) if i % 2 else _text(i, 40), i % 2) for i in range(80)]
    assert toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int")) == sorted(rude)


def test_languages(spark):
    sounds = {"aa": "kalo mira", "bb": "stru gneck"}
    rows = [(i, " ".join(random.Random(i).choices(sounds[k].split() + [k], k=12)), k) for i in range(200) for k in [["aa", "bb"][i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None), (902, "kalo", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in detect_language(docs).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows) and got[902].lang_pred == "aa"
    assert got[900].lang_pred == got[901].lang_pred == "und" and len(got) == 203
    assert detect_language(docs.limit(0)).count() == 0


def test_language_of_texts_of_megabytes(spark):
    """Invented languages with the same letters and other syllables, in texts
    that hold very many different words."""
    sounds = {"aa": ["ka", "lo", "mi", "ra", "tu"], "bb": ["ak", "ol", "im", "ar", "ut"]}

    def text(lang, seed, letters):
        rng = np.random.default_rng(seed)
        parts = np.array([*sounds[lang], *sounds[lang], *(a + b for a in "abcdefghijklmnopqrst" for b in "aeiou"), " ", " ", " ", " ", " ", " "])
        return "".join(parts[rng.integers(0, len(parts), letters // 2)])

    rows = [(i, text(k, i, 400), k) for i in range(200) for k in [["aa", "bb"][i % 2]]]
    rows += [(1000 + i, text(k, 1000 + i, 4_000_000), None) for i, k in enumerate(["aa", "bb"])]
    got = {r.doc_id: r.lang_pred for r in detect_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert (got[1000], got[1001]) == ("aa", "bb")


def test_archive_round_trip(spark, scratch):
    long = "é" * 80
    rows = [(3, "http://a", long), (1, None, long), (2, "http://c", "small"), (4, "http://d", "small"), (5, "e", None), (7, "f", long)]
    path = os.path.join(scratch, "archive")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {int(r.page_id): r for r in read_archive(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", "1"), 7: ("revisit", "1"), 2: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for page, _, html in rows:
        record, payload = bytes(got[page].record), (html or "").encode()
        head, rest = record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        block = rest[: int(fields[b"Content-Length"])]
        assert rest[len(block) :] == b"\r\n\r\n" and got[page].intact and bytes(got[page].payload) == payload
        assert block.split(b"\r\n\r\n", 1)[1] == (b"" if fields[b"WARC-Type"] == b"revisit" else payload)
