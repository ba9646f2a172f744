"""Text operators against plain versions, on made-up rows with odd ones among them."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bedwatch.llm import bpe, chat, context_tree, extraction, language, packing, quality, scoring, similarity, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string"


def made_up_docs() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(400)] + ["the", "of", "and"] * 30
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(30)]
    near = []
    for text in base[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words).upper() if rng.random() < 0.3 else "\n ".join(words))
    odd = [None, "", " \n\t ", "a", "One two three", "one TWO three", "!!! ### 123", "word " * 3000, "x" * 50_000, "<|endoftext|> Σ'S ½ é é", "日本語 текст"]
    texts = base + near + odd + base[:3]
    return [(i * 7 % 101, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)] + [(None, base[0], "en"), (3, base[1], None), (3, base[1], None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.shared_vocabulary(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def key(value):
    return str(value)


def test_ids_and_decoded_text_equal_the_tokenizers_library(docs, vocabulary, tokenizer):
    got = bpe.round_trip(docs, vocabulary).collect()
    in_two_steps = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert sorted(got, key=str) == sorted(in_two_steps, key=str)
    want = []
    for i, text, _ in made_up_docs():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((key(i), ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted((key(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got) == sorted(want)


def test_packing_places_every_id_once_with_little_padding(docs, vocabulary, tokenizer):
    pieces = sorted(packing.pack(docs, vocabulary).collect(), key=lambda r: (r.sequence_id, r.offset))
    ids = collections.defaultdict(list)
    for i, text, _ in made_up_docs():
        ids[i].append(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"))
    assert sum(r.length for r in pieces) == sum(len(x) for own in ids.values() for x in own)
    filled = collections.Counter()
    for r in pieces:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        assert any(len(x) == r.doc_tokens and zlib.crc32(x[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for x in ids[r.doc_id])
    assert max(filled.values()) <= 2048
    assert len(filled) <= sum(filled.values()) / 2048 * 1.1 + 1


def test_packing_plan_uses_up_any_histogram():
    rng = np.random.default_rng(3)
    for histogram in (np.zeros(129, int), rng.integers(0, 500, 129), np.eye(129, dtype=int)[100] * 7):
        left = histogram.copy()
        for shape, times in packing.plan_windows(histogram):
            assert times > 0 and sum(shape) <= 128
            left -= times * np.bincount(shape, minlength=129)
        assert not left.any()


def plain_groups(rows):
    sets = []
    for i, text, _ in rows:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    names = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    return sorted((key(i), len(x), key(names[g])) for (i, x), g in zip(sets, group))


def test_near_duplicate_groups_equal_all_pairs(spark, docs):
    got = sorted((key(r.doc_id), r.n_shingles, key(r.component_id)) for r in similarity.similar_groups(docs).collect())
    assert got == plain_groups(made_up_docs())


def test_quality_counts_equal_a_plain_version(docs):
    def plain(text):
        words = WORDS.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    got = quality.judge(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert sorted((key(r[0]), *r[1:6]) for r in got) == sorted((key(i), *plain(t)) for i, t, _ in made_up_docs())
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_long_text_without_common_words_is_not_kept(spark):
    rng = random.Random(6)  # all words but the common ones are made up for the test
    common = quality.COMMON_WORDS["en"]
    rare = ["".join(rng.choices("aehinorst", k=rng.randint(2, 6))) + "u" for _ in range(2000)]
    rows = [(i, " ".join(rng.choice(common if i < 40 and rng.random() < 0.3 else rare) for _ in range(300)), "en") for i in range(42)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, DOCS)).select("row.doc_id", "base_failed", "kept").collect()}
    assert not any(r.base_failed for r in got.values())
    assert [i for i, r in got.items() if not r.kept] == [40, 41]


def test_language_model_counts_exactly_and_comes_near_the_entropy(spark):
    rng = random.Random(8)
    syllables = ["ta", "ro", "min", "el", "sko", "du"]
    rows = [(i, " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(80)), i % 7 == 0) for i in range(140)] + [(None, None, False), (500, "", True)]
    got = scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    counts = collections.Counter(w for _, t, held in rows if not held for w in [*WORDS.findall(t or ""), "\n"])
    total = sum(counts.values())
    want = {key(i): sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*WORDS.findall(t or ""), "\n"]) for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        assert r.train_tokens == total and abs(r.base_score - want[key(r.doc_id)]) < 1e-6 and r.score < 0
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    entropy = np.log10(4) + 2.5 * np.log10(6)  # of a word of one to four of six syllables
    assert sum(r.score for r in held) > -1.06 * entropy * 80 * len(held)


def test_context_tree_equals_a_plain_one(monkeypatch):
    rng = random.Random(9)  # made-up texts; the last one is not learnt from
    texts = ["".join(rng.choices("aBbé ", k=n)).encode() for n in (0, 1, 5, 300, 80)] + [b"abbz ab"]
    learnt = np.array([True] * 5 + [False])
    monkeypatch.setattr(context_tree, "_BLOCK", 50)
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(x) for x in texts]))
    keys, times = context_tree.distinct_grams(data, offsets, learnt)
    costs = context_tree.gram_costs(keys, times, context_tree.top_of_tree(*context_tree.added(context_tree.shortened(keys), times)))
    got = np.zeros(len(texts))
    for who, gram in context_tree.grams(data, offsets):
        np.add.at(got, who, costs[np.searchsorted(keys, gram)])

    def choices(text):
        """(choice, the six bytes before it from the last one on, outcome) of a text and its end."""
        padded = b"\0" * 6 + text.lower() + b"\0"
        for i in range(6, len(padded)):
            bits = f"{padded[i]:08b}"
            yield from ((bits[:k], padded[i - 6 : i][::-1], int(bits[k])) for k in range(8))

    seen = collections.defaultdict(lambda: [0, 0])
    for text in texts[:5]:
        for choice, before, outcome in choices(text):
            for depth in range(7):
                seen[choice, before[:depth]][outcome] += 1
    below = collections.defaultdict(set)
    for choice, before in list(seen):
        if before:
            below[choice, before[:-1]].add((choice, before))

    def log(node, last):  # of everything seen at a node, in a tree of depth ``last``
        zeros, ones = seen[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
        return (own, own) if len(node[1]) == last else (own, np.logaddexp(own, sum(log(x, last)[1] for x in below[node])) - math.log(2))

    def chance(choice, before):
        done, left, deepest = 0.0, 1.0, 0.5
        for depth in range(7):
            node = choice, before[:depth]
            if node not in seen:
                break
            own, both = log(node, 2 if depth < 2 else 6)
            share = 0 if depth == 6 else math.exp(own - math.log(2) - both)
            deepest = (seen[node][1] + 0.5) / (sum(seen[node]) + 1)
            done, left = done + left * share * deepest, left * (1 - share)
        return done + left * deepest

    for text, score in zip(texts, got):
        want = sum(math.log10(p if outcome else 1 - p) for choice, before, outcome in choices(text) for p in [chance(choice, before)])
        assert abs(score - want) < 1e-6 * max(1, abs(want))


def test_language_is_recognised_on_held_out_texts(spark, vocabulary):
    rng = random.Random(2)
    spoken = {"en": ["the", "house", "and", "river", "with"], "de": ["der", "und", "fluss", "haus", "nicht"]}
    rows = [(i, " ".join(rng.choices(spoken[lang], k=30)), lang) for i in range(40) for lang in spoken]
    known = spark.createDataFrame(rows[:40], DOCS)
    odd = [(900, None, None), (901, "123 !!", None), (902, "a" * 5000, None)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame([(i * 2 + (x == "en"), t, x) for i, t, x in rows[40:]] + odd, DOCS), language.train(known, vocabulary.value)).collect()}
    assert all(r.lang_pred == ("en" if i % 2 else "de") for i, r in got.items() if i < 900)
    assert (got[900].lang_pred, got[900].score, got[901].lang_pred) == ("und", 0.0, "und") and got[902].lang_pred != "und"


def test_word_probabilities_sum_all_segmentations():
    rng = random.Random(12)  # pieces and words are made up for the test
    pieces = sorted({"".join(rng.choices("abé", k=rng.randint(1, 12))) for _ in range(300)} - {"b"})
    chances = np.random.default_rng(1).dirichlet(np.ones(len(pieces) + 1), 2).T
    model = language.LanguageModel(language.Pieces(pieces), ["x", "y"], chances)
    words = ["".join(rng.choices("abéB-", k=n)) for n in [*range(1, 60), 3000]] + ["12", "b", "q" * 700, "ab'" + pieces[-1]]

    def plain(run, k):
        ways = [(1.0, 0)]  # a number and a power of two
        for end in range(1, len(run) + 1):
            fits = [(ways[a], chances[pieces.index(run[a:end]) + 1 if run[a:end] in pieces else 0, k]) for a in range(max(0, end - 12), end) if end - a == 1 or run[a:end] in pieces]
            top = max(e for (_, e), _ in fits)
            m, e = np.frexp(sum(w * p * 2.0 ** (x - top) for (w, x), p in fits))
            ways.append((float(m), int(e) + top))
        return np.log(ways[-1][0]) + ways[-1][1] * np.log(2)

    got = model.word_logs([w.encode() for w in words])
    for word, (*logs, letters) in zip(words, got):
        runs = re.findall("[a-zé]+", word.lower())
        assert letters == sum(map(len, runs))
        np.testing.assert_allclose(logs, [sum(plain(run, k) for run in runs) for k in range(2)], rtol=1e-9)


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(4)  # both the texts and the insults are made up for the test
    words, insults = ["tree", "stone", "walk", "light", "paper", "seven"], ["grobnik", "fleshwit"]

    def text(toxic):
        return " ".join(rng.choices(words, k=40) + rng.choices(insults, k=3) * toxic)

    rows = [(i, text(i % 2), "x") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (300, None, None), (301, "", None)], DOCS)
    got = {r.doc_id: r.toxicity for r in toxicity.classify(docs, toxicity.train(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(150, 200))
    assert 0 <= got[300] == got[301] < 0.5


def test_main_text_leaves_out_everything_else():
    # a made-up page
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies, really.</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
    text, with a comma.<br><p>Second one.<ul><li>Item<li>Other</ul><form><p>Name:</p></form>
    <div class="comments"><p>Nice text, thanks!</p></div></article><footer>&copy; Me. All rights.</footer>"""
    assert extraction.main_text(page) == "Title & more\n\nFirst bold text, with a comma.\n\nSecond one.\n\nItem\n\nOther"
    assert extraction.main_text("<div><div id=menu><a>One</a></div><div><p>Some long text, here.</p><p>And more.</p></div></div>") == "Some long text, here.\n\nAnd more."
    assert [extraction.main_text(x) for x in (None, "", "<p", "<script>x")] == ["", "", "", ""]


def test_scores_and_not_names_decide_within_an_article():
    # a made-up page
    prose = "We looked at all papers, old and new, and read each of them twice; the rest was left out."
    page = f"""<article><h1><a href=x>Reviews</a></h1><p>{prose}</p><h2 id="related-work">Related work</h2><p>{prose}</p>
    <section id="search-strategy"><h2>Search strategy</h2><p>{prose}</p><p>{prose}</p></section><table><tr><td>7<td>8</table>
    <ul><li><a href=a>One page</a><li><a href=b>Another page</a><li><a href=c>A third page</a></ul>
    <div class="share-buttons"><p>Share this</p></div><div id="comments"><p>{prose}</p></div></article>"""
    want = ["Reviews", prose, "Related work", prose, "Search strategy", prose, prose, "7", "8"]
    assert extraction.main_text(page).split("\n\n") == want
    assert extraction.main_text(page.replace("article>", "div>")).split("\n\n") == want


def test_adverts_and_notices_inside_an_article_are_not_its_text():
    # a made-up page; the prose in its adverts and notices reads like the article
    prose = "We looked at all papers, old and new, and read each of them twice; the rest was left out."
    names = ["advertisement", "ad", "inline-ad", "ad-slot-3", "box sponsored", "cookie-notice", "cookie_banner", "notice", "newsletter", "newsletter-signup"]
    other = "".join(f'<div class="{x}"><p>{prose}</p></div>' for x in names)
    own = "".join(f'<div class="{x}"><p>{prose}</p></div>' for x in ("adder", "noticeable", "road", "lead"))
    page = f"<article><header><h1>Title</h1></header><p>{prose}</p>{other}{own}<h2 id=notice>Notice</h2><p>{prose}</p></article>"
    assert extraction.main_text(page).split("\n\n") == ["Title", *[prose] * 5, "Notice", prose]


def test_deeply_nested_pages_take_time_in_proportion():
    deep = 100_000  # would take minutes if each block held the path to it
    assert extraction.main_text("<article>" + "<div>a" * deep) == "\n\n".join("a" * deep)
    assert extraction.main_text("<div>" * deep + "Text, at last." + "</b></p></div>" * deep) == "Text, at last."


def test_every_speaker_is_the_assistant_once(spark):
    # made-up chat turns
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 3, "ann", None), (1, 3, "ann", None), (2, None, None, "Alone")]
    got = {(r.conv_id, r.speaker): r for r in chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = got[1, "ann"]
    assert [ann.text[a:b] for a, b in ann.trained] == ["Hi<|im_end|>", "<|im_end|>"]
    assert "<|im_start|>user name=bob\nHello < |im_end|><|im_end|>\n" in ann.text and ann.text.startswith("<|im_start|>system\nBe kind.")


def test_later_parts_of_a_long_conversation_begin_with_what_was_said_before(spark):
    # made-up chat turns with gaps in their numbers; cat speaks only once
    rows = [(1, 0, "system", "Be kind.")] + [(1, 10 * i, "cat" if i == 3 else ["ann", "bob"][i % 2], f"says {i}.") for i in range(1, 150)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {r.speaker: r for r in chat.rotate_perspectives(turns).collect()}
    assert set(whole) == {"ann", "bob", "cat"}
    for speaker, r in whole.items():
        assert r.n_turns == 150 and re.findall(r"says \d+\.", r.text) == [text for *_, text in rows[1:]]
        assert [r.text[a:b] for a, b in r.trained] == [f"{text}<|im_end|>" for _, _, role, text in rows if role == speaker]
    got = chat.rotate_perspectives(turns, turns=64).collect()
    learnt = sorted((r.speaker, r.text[a:b]) for r in got for a, b in r.trained)
    assert learnt == sorted((role, f"{text}<|im_end|>") for _, _, role, text in rows[1:])
    assert {(r.part, r.speaker) for r in got} == {(0, "cat")} | {(k, who) for k in range(3) for who in ("ann", "bob")}
    for r in got:
        assert r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and r.text.count("Be kind.") == 1
        said = [int(x) for x in re.findall(r"says (\d+)\.", r.text)]
        assert said == list(range(max(1, 64 * r.part - 16), min(150, 64 * r.part + 64))) and r.n_turns == len(said) + 1


def test_empty_tables_give_empty_results(spark, vocabulary):
    none = spark.createDataFrame([], DOCS)
    model = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    results = [
        bpe.decode(bpe.encode(none, vocabulary), vocabulary), packing.pack(none, vocabulary), similarity.similar_groups(none), quality.judge(none),
        scoring.score_documents(none.selectExpr("*", "true AS held_out")), language.identify(none, language.train(none, vocabulary.value)), toxicity.classify(none, model),
        extraction.extract(spark.createDataFrame([], "page_id long, url string, html string")),
        chat.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_one_copy_stays_whatever_the_ids(spark):
    texts = [" ".join(f"{x}{i}" for i in range(60)) for x in "abcd"]  # made up for the test
    rows = [(1, texts[0], "en"), (1, texts[0], "en"), (2, texts[0], "en"), (2, texts[1], "en"), (None, texts[2], "en"), (None, texts[2], "en"), (9, texts[3], "en"), (None, texts[3], "en"), (4, texts[3], "en")]
    got = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, DOCS).repartition(3), "").collect()
    assert sorted((r.text, r.doc_id) for r in got) == list(zip(texts, [1, 2, None, 4]))


def test_near_duplicates_of_a_much_edited_text_equal_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(240):  # edits of one made-up text, and of its edits, from barely changed to unlike it
        own = list(words if i < 80 or rng.random() < 0.6 else rows[rng.randrange(i)][1].split())
        for _ in range(rng.randint(0, 6)):
            at, edit = rng.randrange(len(own)), rng.random()
            own[at : at + (rng.randint(1, 12) if edit < 0.5 else 0)] = [f"e{rng.randrange(4)}"] * (edit > 0.3) * rng.randint(1, 9)
        rows.append((i, " ".join(own), None))
    got = similarity.similar_groups(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert sorted((key(r.doc_id), r.n_shingles, key(r.component_id)) for r in got) == plain_groups(rows)


def test_a_long_text_has_the_features_it_has_when_counted_at_once(monkeypatch):
    rng = np.random.default_rng(3)
    text = rng.choice(np.frombuffer(b"abcd \n", np.uint8), 5000)
    offsets = np.array([0, len(text)])
    whole = toxicity._present(text, offsets, None)[1]
    monkeypatch.setattr(toxicity, "_CHUNK_BYTES", 700)
    assert sorted(toxicity._present(text, offsets, None)[1]) == sorted(whole)
