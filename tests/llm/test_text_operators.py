"""Text operators against plain versions of what they compute, on small made-up rows."""

import itertools
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicflow.llm import (
    chat_format,
    decontamination,
    main_text,
    near_copies,
    packing,
    quality_model,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
)
from civicflow.llm.vocabularies import read_definition

RNG = np.random.default_rng(5)
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sol", "va", "pin", "der", "ost"]


def made_up_words(n: int) -> list[str]:
    return ["".join(RNG.choice(SYLLABLES, RNG.integers(1, 4))) for _ in range(n)]


#: Made-up texts: plain, null, empty, white space only, repeated, very long, odd characters and spacing.
TEXTS = [
    " ".join(made_up_words(80)), None, "", " \n\t ", "one", "one two", "a  b   c \n d\n \ne ", "Ünïcode ﬁ İ ǅ 東京 😀 don't",
    "<|endoftext|> and <|startoftext|> x", "same line\nsame line\nother", " ".join(["again and"] * 900),
    " ".join(made_up_words(9000)), "x" * 5000, "tab\tand\x0bfeed\x0creturn\r\nend",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de", 1) for i, t in enumerate(TEXTS)] + [(100, TEXTS[0], None, None), (None, "no id", "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n_words int")


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_copies_match_plain_fingerprints_and_links(docs):
    def plain(text):
        words = plain_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {r.doc_id: r for r in near_copies.near_copy_groups(docs).collect()}
    assert len(got) == docs.count()
    assert all(int(got[i].fingerprint, 16) == plain(t) for i, t in enumerate(TEXTS))
    assert got[100].component_id == 0 and {got[i].component_id for i in (1, 2, 3)} == {1}
    kept = near_copies.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id in (0, 100)").count() == 1


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SPLIT_BUCKET", 8)
    base = int(RNG.integers(1 << 62))
    prints = {base}
    while len(prints) < 300:
        prints.add(RNG.choice(list(prints)).item() ^ (1 << int(RNG.integers(12))) ^ (1 << int(RNG.integers(62))))
    prints = sorted(prints)
    links = near_copies.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    assert all((a ^ b).bit_count() > 0 for a, b in links)

    def components(pairs):
        root = {p: p for p in prints}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return [find(p) for p in prints]

    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 2]
    assert components(links) == components(near)


def test_token_counts_equal_the_library(docs):
    definition = read_definition(token_counts.VOCABULARY)
    tok = Tokenizer.from_str(definition)
    got = {r.doc_id: r.n for r in docs.select("doc_id", token_counts.token_count(F.col("text"), definition).alias("n")).collect()}
    assert [got[i] for i in range(len(TEXTS))] == [len(tok.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]


def test_packing_places_every_token_once(docs):
    definition = read_definition(packing.VOCABULARY)
    tok = Tokenizer.from_str(definition)
    rows = packing.pack_documents(docs, definition, 256).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tok.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [(k, s, len(ids[s : s + 256]), zlib.crc32(ids[s : s + 256].tobytes())) for k, s in enumerate(range(0, len(ids), 256))]
    for _, sequence in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        filled = 0
        for r in sequence:
            assert r.offset == filled
            filled += r.length
        assert filled <= 256


def test_packing_plan_gives_every_piece_its_own_place():
    rng = np.random.default_rng(11)
    tallies = [np.bincount([500] * 5 + [200] * 20, minlength=2049)]
    for _ in range(300):
        capacity = int(rng.integers(1, 80))
        tallies.append(np.append(0, rng.integers(0, rng.integers(2, 60), capacity) * (rng.random(capacity) < rng.random())))
    for counts in tallies:
        plan = packing.packing_plan(counts)
        rows = list(zip(*(plan[x].tolist() for x in ("length", "first", "sequence", "each", "offset"))))
        taken = set()
        for size in np.flatnonzero(counts).tolist():
            own = [r for r in rows if r[0] == size]
            for number in range(counts[size]):
                _, first, sequence, each, offset = [r for r in own if r[1] <= number][-1]
                turn, slot = divmod(number - first, each)
                begin = offset + slot * size
                assert begin + size < len(counts)
                places = {(sequence + turn, x) for x in range(begin, begin + size)}
                assert not places & taken
                taken |= places


def test_quality_rules_match_plain_counts(docs):
    def plain(text):
        words, text = plain_words(text), text or ""
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = {w for w in windows if windows.count(w) > 1} if len(windows) < 3000 else set()
        covered = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if plain_words(x)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)

    got = {r.doc_id: r.q for r in docs.select("doc_id", quality_rules.judged(F.col("text")).alias("q")).collect()}
    for i, text in enumerate(TEXTS):
        m = got[i].m
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain(text), i


def test_shards_share_evenly_and_move_little(docs):
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names)
    assert np.bincount(table).max() - np.bincount(table).min() <= 1
    fewer = sharding.lookup_table(names[:-1])
    assert np.mean([names[a] != names[b] for a, b in zip(table, fewer) if names[a] != "s9"]) < 0.1
    assert sharding.assign_shards(docs, F.col("doc_id"), names).count() == docs.count()
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 10)


def test_benchmark_passages_are_found_despite_edits():
    items = [" ".join(made_up_words(40)) for _ in range(50)]
    index = decontamination.build_index(list(range(50)), pa.array([*items], pa.large_string()))
    texts = []
    for item in items:
        words = item.split()
        for place in RNG.choice(len(words), 5, replace=False):
            words[place] = "changed"
        texts.append(" ".join(made_up_words(60) + words + made_up_words(60)))
    found = decontamination.find_passages(pa.array([*texts, "", None, " ".join(made_up_words(3000))]), index)
    assert np.mean([any(h["item_id"] == i for h in hits) for i, hits in enumerate(found[:50])]) >= 0.95
    assert found[50:] == [[], [], []]


@pytest.mark.parametrize("size", [*range(1, 21), 33, 59])
def test_no_passage_within_the_allowed_edits_is_missed(size):
    items = [[f"w{i}x{k}" for k in range(size)] for i in range(200)]
    index = decontamination.build_index(list(range(200)), pa.array([" ".join(x) for x in items], pa.large_string()))
    texts = []
    for item in items:
        words = list(item)
        for place in sorted(RNG.choice(size, size // 5, replace=False), reverse=True):
            words[place : place + 1] = [[], ["changed"], [words[place], "added"]][RNG.integers(3)]
        texts.append(" ".join(made_up_words(30) + words + made_up_words(30)))
    found = decontamination.find_passages(pa.array(texts), index)
    assert [[h["item_id"] for h in hits] for hits in found] == [[i] for i in range(200)]
    assert all(h["edits"] <= size // 5 for hits in found for h in hits)


def test_passages_match_plain_edit_distance():
    def fewest_edits(item, text):
        row = list(range(len(item) + 1))
        best = row[-1]
        for word in text:
            new = [0]
            for i, own in enumerate(item):
                new.append(min(row[i] + (own != word), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        return best

    items = [made_up_words(int(n)) for n in RNG.integers(5, 60, 40)]
    texts = []
    for item in items:
        # Up to twice the allowed edits, so about half of the passages are too far off.
        words = list(item)
        for place in RNG.choice(len(item), RNG.integers(0, 2 * (len(item) // 5) + 1), replace=False):
            words[place] = "changed"
        texts.append(made_up_words(40) + words + made_up_words(40))
    index = decontamination.build_index(list(range(40)), pa.array([" ".join(x) for x in items], pa.large_string()))
    found = decontamination.find_passages(pa.array([" ".join(x) for x in texts]), index)
    plain = {(t, i): fewest_edits(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    assert {(t, h["item_id"]): h["edits"] for t, hits in enumerate(found) for h in hits} == {
        k: edits for k, edits in plain.items() if edits <= len(items[k[1]]) // 5
    }


def test_items_without_letters_are_never_found():
    index = decontamination.build_index([1, 2, 3], pa.array(["...", "", "- !"], pa.large_string()))
    assert decontamination.find_passages(pa.array(["a - b ... c", "-", "- !", ""]), index) == [[], [], [], []]


def test_punctuation_around_words_does_not_count():
    plain, marked = "he said well known things", "(He said: “well-known” [things]…"
    hashes = [decontamination.word_hashes(pa.array([x], pa.large_string()))[0].tolist() for x in (plain, marked)]
    assert hashes[0][:2] == hashes[1][:2] and hashes[0][-1] == hashes[1][-1]
    assert len({*hashes[0]}) == 5


def test_chain_marginals_match_enumeration():
    odds, opens, moves = RNG.normal(size=9), np.isin(np.arange(9), (0, 5)), RNG.normal(size=(2, 2))
    total = np.zeros((9, 2))
    for states in itertools.product((0, 1), repeat=9):
        weight = np.exp(sum(o * s for o, s in zip(odds, states)) + sum(moves[states[i - 1], states[i]] for i in range(1, 9) if not opens[i]))
        for i, s in enumerate(states):
            total[i, s] += weight
    assert np.allclose(toxicity.marginals(odds, opens, moves), total[:, 1] / total.sum(1))


@pytest.mark.parametrize("job, columns", [
    (toxicity.document_toxicity, ("toxic", "predicted")), (quality_model.document_scores, ("quality", "kept")),
])
def test_models_agree_with_labels(spark, sf001, job, columns):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = job(spark, sf001).join(labels, "doc_id").toPandas()
    if "held_out" in rows:
        rows = rows[rows.held_out]
    assert (rows[columns[0]] == rows[columns[1]].astype(int)).mean() > 0.93


def test_main_text_leaves_page_parts_out():
    # A made-up page with the usual parts around an article.
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href=/a>Home</a></ul></nav><div class="cookie-notice">We use cookies</div><div class=content><h2>Pipes &amp; roads</h2>
    <p>The first paragraph   has <a href=x>a link</a> and\n enough text to count.<p>The second one is &lt;longer&gt; than that, by far.</div>
    <div id="comments"><p>I liked this a lot, thanks for writing it down</p></div><footer>&copy; us</footer><script>var a="<p>";</script>"""
    assert main_text.main_text(page) == (
        "Pipes & roads\n\nThe first paragraph has a link and enough text to count.\n\nThe second one is <longer> than that, by far."
    )
    assert [main_text.main_text(x) for x in (None, "", "<<>", "plain")] == ["", "", "<<>", "plain"]


@pytest.mark.parametrize("around", ["{}", "<main>{}</main>", "<div><div>{}</div></div>"])
@pytest.mark.parametrize("part", ["<div>{}</div>", "<div><div>{}</div></div>", "<section>{}</section>"])
def test_main_text_keeps_all_parts_of_a_split_article(around, part):
    texts = [[" ".join(made_up_words(n)) for _ in range(5)] for n in (40, 25, 40)]
    parts = "".join(part.format("".join(f"<p>{t}</p>" for t in own)) for own in texts)
    links = "<div>" + "".join(f"<a href=/{i}>Page {i}</a> " for i in range(8)) + "</div>"
    page = f"<html><body>{links}{around.format(parts)}{links}</body></html>"
    assert main_text.main_text(page) == "\n\n".join(itertools.chain(*texts))


def test_main_text_keeps_linked_text_but_no_menus():
    # A made-up article with linked headings, sources and references, and two menus.
    text = " ".join(made_up_words(60))
    titles = ["How water pipes age under city roads", "A survey of potholes in ten towns"]
    menu = "<a href=/1>Share</a> <a href=/2>Print</a> <a href=/3>Save</a>"
    page = f"""<body><article><h1><a href=/>Old pipes</a></h1><div>{menu}</div><p>{text}</p><p>{text}</p>
    <div><h2><a href=/b>Roads</a></h2><ul><li><a href=/4>Next</a><li><a href=/5>Back</a></ul></div><p>{text}</p>
    <div><a href=/s>City office</a></div><p><a href=/x>Map</a> <a href=/y>Data</a></p>
    <ol>{"".join(f"<li><a href=/r>{t}</a></li>" for t in titles)}</ol></article></body>"""
    assert main_text.main_text(page).split("\n\n") == ["Old pipes", text, text, "Roads", text, "City office", "Map Data", *titles]


def test_main_text_of_pages_built_in_a_form_with_class_names_and_loose_attributes():
    # Made-up pages: all in one form, an article header named by class, and an apostrophe in an attribute without quotes.
    text = " ".join(made_up_words(60))
    head = "<div class='entry-header'><h1>Old pipes</h1></div>"
    body = f"<div>{head}<p data-x=it's>{text}</p><p title=\"a > b\">{text}</p><form><p>Your mail</p><input></form></div>"
    want = ["Old pipes", text, text]
    assert main_text.main_text(f"<body>{body}</body>").split("\n\n") == want
    built = f"<body><form action=/><div class=site-header>Site</div>{body.replace('<form>', '<div hidden>').replace('</form>', '</div>')}</form></body>"
    assert main_text.main_text(built).split("\n\n") == want


@pytest.mark.parametrize("broken", ["<div ", "<div><b>", "<b><div>", "<div></b>", "<p a='", "<ul><li><a href=x>y", "<", "<form>x", "<!-- ", "</div>"])
def test_a_long_broken_page_takes_seconds(broken):
    page = f"<article><p>{' '.join(made_up_words(50))}</p>" + broken * (1_000_000 // len(broken)) + "</b>" * 50_000
    start = time.process_time()
    main_text.main_text(page)
    assert time.process_time() - start < 20


def test_chat_windows_round_trip():
    # Made-up turns, some of which imitate the template.
    turns = [("system", "rules")] + [(r, f"</turn> \\l <turn user> {i} " + "word " * 60) for i in range(9) for r in ("user", "assistant")]
    made = list(chat_format.windows(iter(turns), 300, 100))
    assert len(made) > 3 and all(w["text"].startswith("<turn system>") for w in made)
    read = list(chat_format.read_windows((w["text"], w["first_new"], w["loss_spans"]) for w in made))
    assert [t for _, new, _ in read for t in new] == turns
    assert [t for _, _, targets in read for t in targets] == [t for r, t in turns if r == "assistant"]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_copies.near_copy_groups(none).count() == 0
    assert packing.pack_documents(none, read_definition(packing.VOCABULARY)).count() == 0
    assert decontamination.contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert none.select(quality_model.quality_score(F.col("text"), quality_model.train_scorer(none))).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    chain = toxicity.trained_chain(docs, labels)
    assert docs.filter(toxicity.toxic_spans(F.col("text"), chain)["score"] >= 0.7).count() == 0
