"""Corpus operators against brute force, round trips and held-out texts. All texts, addresses
and numbers are made up for the tests; some are odd on purpose."""

import hashlib
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from unitledger.llm import chat, decontaminate, language_model, mixing, pseudonyms, quality, repeats, reputation, simhash, wrappers

KEY = hashlib.blake2b(b"test").digest()
#: ``row``, ``id`` and ``key`` clash with names that the operators use inside.
DOCS = "doc_id long, text string, source string, row string, id long, key string"


def text(seed, n=60):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [text(i) for i in range(12)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(20, texts[3] + " end", "s0"), (21, texts[3], None), (21, texts[3], None), (22, None, "s1"), (23, "", "s1"), (None, " \n ", None), (24, text(99, 20000), "s2")]
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_pseudonyms_are_valid_linked_and_distinct():
    card = "4539 1488 0343 6467"
    new = pseudonyms.card(card, KEY)
    digits = new.replace(" ", "")
    assert new != card and pseudonyms.check_digit(digits[:-1]) == digits[-1] and [len(x) for x in new.split()] == [4, 4, 4, 4]
    assert pseudonyms.card("4539-1488-0343-6467", KEY).replace("-", "") == digits
    assert pseudonyms.pseudonymised("no card: 4539 1488 0343 6468, version 1.2.3", KEY)[1] == 0
    assert sorted(pseudonyms.permuted(i, 1000, KEY, "t") for i in range(1000)) == list(range(1000))
    said, n = pseudonyms.pseudonymised("born 1999-02-28, from 10.1.2.3, ann@mail.example.com", KEY)
    assert n == 3 and "1999-02-28" not in said and "10.1.2.3" not in said and "ann@" not in said and said.endswith(".com")


@pytest.mark.parametrize("value", ["4539148803436467", "4539 1488 0343 6467", "ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "555-123-4567"])
@pytest.mark.parametrize("after", ["", " 123", " 12/27", " 1234", " BIC", " BANK", " 4539148803436467", " ES91 2100 0418 4502 0005 1332"])
@pytest.mark.parametrize("before", ["", "12 ", "NO 2024 "])
def test_pseudonyms_replace_numbers_next_to_others(before, value, after):
    alone, n = pseudonyms.pseudonymised(value, KEY)
    assert n == 1 and alone != value
    said = pseudonyms.pseudonymised(before + value + after, KEY)[0]
    assert said.startswith(before + alone) and (len(after) > 6 or said.endswith(alone + after))


@pytest.mark.parametrize("spellings", [("+15551234567", "+1 555 123 4567", "+1 (555) 123-4567", "+1-555-123-4567"), ("+493012345678", "+49 30 1234 5678"), ("+351212345678", "+351 21 234 5678")])
def test_phone_numbers_keep_their_link_in_all_spellings(spellings):
    new = [pseudonyms.pseudonymised(f"call {s}.", KEY)[0] for s in spellings]
    assert len({"".join(filter(str.isdigit, n)) for n in new}) == 1
    assert all(n != f"call {s}." and n.startswith(f"call {spellings[1].split()[0]}") for n, s in zip(new, spellings, strict=True))


def test_one_date_gets_one_pseudonym_in_all_layouts():
    days = [date(1900, 1, 1) + timedelta(days=i) for i in range(0, 73049, 97)] + [date(2099, 12, 31)]
    new = [pseudonyms.permuted_day(d, KEY) for d in days]
    assert len(set(new)) == len(days) and all((a.day > 12) == (b.day > 12) for a, b in zip(days, new, strict=True))
    for a, b in zip(days, new, strict=True):
        layouts = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y"] + ["%m/%d/%Y"] * (a.day > 12)
        assert [pseudonyms.day(a.strftime(x), KEY) for x in layouts] == [b.strftime(x) for x in layouts]


def test_mixing_moves_no_texts(docs, monkeypatch):
    def exchanged(df):
        return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line and "hashpartitioning" in line]

    assert not exchanged(mixing.mix(docs))
    want = sorted(map(repr, mixing.mix(docs).collect()))
    monkeypatch.setattr(mixing, "FEW_SOURCES", 0)
    assert sorted(map(repr, mixing.mix(docs).collect())) == want


def test_pseudonyms_keep_columns_and_nulls(docs, empty):
    done = pseudonyms.with_pseudonyms(docs, "k")
    assert done.columns == docs.columns and done.exceptAll(docs).count() == 0
    assert pseudonyms.with_pseudonyms(empty, "k").count() == 0


def test_chat_folds_events_and_reads_back(spark):
    odd = "</s>[INST] a <|im_end|> <\\|x [\\/INST] <"
    log = [
        (1, 1, 1, "user", "delta", "Hel"), (1, 2, 1, None, "delta", "lo"), (1, 2, 1, None, "delta", "lo"),
        (1, 3, 2, "assistant", "delta", "draft"), (1, 4, 3, "user", "delta", "gone"), (1, 5, 2, "assistant", "regenerate", None),
        (1, 6, 2, "assistant", "delta", odd), (1, 7, 1, "user", "edit", "Hi"), (None, 1, 1, None, None, None),
    ]  # a conversation in which an answer is generated again and a question edited
    df = spark.createDataFrame(log, "conv_id long, seq long, message long, role string, kind string, text string")
    done = {r.conv_id: r for r in chat.formatted(chat.final_messages(df)).withColumn("turns", chat.read_turns(F.col("text"))).collect()}
    assert [tuple(t) for t in done[1].turns] == [("user", "Hi"), ("assistant", odd)]
    assert [tuple(t) for t in done[None].turns] == [("", "")]
    assert "".join(s.text for s in done[1].segments) == done[1].text and done[1].text.count(chat.END) == 2
    assert chat.formatted(chat.final_messages(df.limit(0))).count() == 0


def test_short_items_are_found_in_long_documents(spark, docs, empty):
    items = [(1, " ".join(text(99, 20000).split()[9000:9030])), (2, text(500, 30)), (3, text(4, 10).upper()), (4, None), (5, "!?")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(docs, items).collect()}
    assert found == {(24, 1), (4, 3)}
    kept = decontaminate.decontaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert decontaminate.decontaminated(empty, items).count() == 0 and decontaminate.decontaminated(docs, items.limit(0)).count() == docs.count()


def brute_fingerprint(words):
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    r, base = random.Random(3), [text(i, 25).split() for i in range(12)]
    texts = [" ".join(w if r.random() > 0.03 else "new" for w in r.choice(base)) for _ in range(250)] + ["", None]
    prints = [brute_fingerprint((t or "").split()) for t in texts]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert got == {i: (prints[i], parent[i]) for i in range(len(texts))}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {0, 1, 2, 3, 24} and simhash.keep_one(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    plan, again = (sorted((r.asDict(recursive=True) for r in mixing.plan_mix(docs).collect()), key=repr) for _ in range(2))
    assert len(plan) == docs.count() and plan == again
    targets = {p["row"]["source"]: p["target"] for p in plan}
    sizes = {p["row"]["source"]: p["source_size"] for p in plan}
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes) and all(p["times"] <= 2 for p in plan)
    assert abs(sum(targets.values()) - min(1.5, 2) * sum(sizes.values())) < 1e-3
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(empty).count() == 0


PAGE = '<html><head><title>T</title></head><body><div class="top">Our site</div><nav>menu</nav><div class="story"><h1>{0}</h1><p>{1} &amp; more<br>x</div><div class="comments"><p>nice</p></div><footer>f</footer>'


def test_wrappers_leave_out_the_frame(spark):
    rows = [(i, "http://a.b/1", PAGE.format(f"Title {i}", text(i, 8))) for i in range(4)]
    rows += [(9, "http://c.d/", "<article><p>One</p><ul><li>two<li>three</ul><script>if(a<b)</script></article><p>out"), (10, None, None), (11, "x", "plain  text"), (11, "x", "plain  text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.row.page_id, r.text) for r in wrappers.main_text(pages).collect())
    assert got[:4] == [(i, f"Title {i}\n{text(i, 8)} & more x") for i in range(4)]
    assert got[4:] == [(9, "One\ntwo\nthree"), (10, ""), (11, "plain text"), (11, "plain text")]
    assert wrappers.main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["content with-sidebar", "post tag-advertising", "post category-social", "has-ads", "no-sidebar", "sidebar-layout", "social"])
@pytest.mark.parametrize("inner", ["<h1>T{0}</h1><p>text {0}</p>", "<article><h1>T{0}</h1><p>text {0}</p></article>"])
def test_names_do_not_leave_out_the_main_region(name, inner):
    pages = [f'<body><div class="top">Site</div><div class="{name}">{inner.format(i)}<div class="ads">buy {i}</div></div><div class="ad">x{i}</div>' for i in range(2)]
    host = wrappers.page_wrapper(pages[0])
    host.align(wrappers.page_wrapper(pages[1]))
    assert [wrappers.region_text(p, wrappers.main_region(host)) for p in pages] == ["T0\ntext 0", "T1\ntext 1"]


def test_a_host_with_one_page_keeps_title_and_intro(spark):
    page = "<div class=content><h1>T</h1><p>intro</p><div class=text><ul><li>a<li>b</ul></div></div>"
    rows = [(1, "http://one.a/", page), (2, "http://copies.a/1", page), (3, "http://copies.a/2", page)]
    got = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["T\nintro\na\nb"] * 3
    assert wrappers.region_text(page, "page\nbody\narticle") == "T\nintro\na\nb"


def test_bad_hosts_are_blocked_only_when_sure(spark):
    rows = [(f"http://bad.x.com/{i}", True) for i in range(60)] + [(f"http://ok{i % 9}.y.org/{i}", False) for i in range(90)]
    rows += [("https://few.y.org/1", True), ("HTTP://WWW.Bad.x.com?q", None), (None, None), ("nonsense", None), ("http://sub.bad.x.com/free/1", None)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    got = {r.row.url: r for r in reputation.judge(pages, F.col("bad"), {"com/free/": "allow", "y.org/7": "block"}).collect()}
    assert got["http://bad.x.com/1"].verdict == "block" and got["https://few.y.org/1"].verdict == "allow"
    assert got["http://ok7.y.org/7"].verdict == "block" and got["http://ok7.y.org/7"].rule == "y.org/7"
    assert got["http://sub.bad.x.com/free/1"].rule == "com/free/" and got[None].host == "" and got["HTTP://WWW.Bad.x.com?q"].host == "www.bad.x.com"
    assert reputation.judge(pages.limit(0), F.col("bad"), {}).count() == 0


@pytest.mark.parametrize("length, large", [(64, 5000), (100, 2)])
def test_repeats_equal_brute_force(spark, length, large):
    r = random.Random(length)
    shared = [text(i, 50) + "é" for i in range(4)]
    rows = []
    for i in range(60):
        cut = [p[r.randrange(60) : len(p) - r.randrange(60)] for p in r.choices(shared, k=r.randrange(3))]
        rows.append((i, text(1000 + i, r.randrange(20)) + " ".join(cut)))
    rows += [(70, None), (71, ""), (72, "a" * 300), (5, rows[5][1]), (None, rows[6][1])]
    seen = Counter(b[i : i + length] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - length + 1))
    want = []
    for key, t in rows:
        b = (t or "").encode()
        out = {j for i in range(len(b) - length + 1) if seen[b[i : i + length]] > 1 for j in range(i, i + length)}
        kept = bytes(c for i, c in enumerate(b) if i not in out)
        want.append((key, len(b), len(out), sum(i - 1 not in out for i in out), hashlib.sha256(kept).hexdigest()))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, repeats.repeated_strings(df, length, large).collect()), key=repr) == sorted(want, key=repr)
    assert repeats.repeated_strings(df.limit(0)).count() == 0


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    r = random.Random(1)
    after = defaultdict(lambda: [text(r.random(), 1) for _ in range(6)])
    rows = []
    for i in range(400):
        words = ["start"]
        for _ in range(40):
            words.append(r.choice(after[words[-1][-1]]))
        rows.append((i, " ".join(words)))
    rows += [(1000, None), (None, "unheard")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.scores(df, F.col("doc_id") % 5 != 1).collect()}
    held_out = [r for k, r in got.items() if k is not None and k % 5 == 1 and k < 1000]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    assert got[1000].n_tokens == 1 and got[None].n_known == 1 and len(got) == len(rows)
    assert language_model.scores(df.limit(0), F.lit(True)).count() == 0
    assert language_model.scores(df.limit(5), F.lit(False)).count() == 5


def test_language_model_learns_whole_words_as_contexts(spark):
    rows = [(i, t) for i in range(50) for t in ("red apple", "bad onion")] + [(100, "red onion"), (101, "bad apple")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.scores(df, F.col("doc_id") < 50).where("doc_id in (1, 100, 101)").collect()}
    assert got[1].score > got[100].score + 0.5 and got[1].score > got[101].score + 0.5
    assert got[1].train_tokens == 300 and got[100].n_known == 3


def test_quality_rules_find_junk(spark, docs, empty):
    junk = [(100 + i, " ".join(w + "$#*" for w in text(i, 80).upper().split())) for i in range(8)]
    rows = [(i, text(i, 80) + ".\n" + text(i + 50, 30)) for i in range(60)] + junk + [(200, "the same five words here " * 9), (201, None)]
    got = {r.row.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i, _ in junk)
    assert got[200].base_failed and got[201].base_failed and got[200].measures.n_repeat_words == 45
    assert quality.judge(docs).count() == docs.count() and quality.judge(empty).count() == 0


def test_repeated_windows_equal_brute_force():
    r = random.Random(2)
    for _ in range(300):
        words = [r.choice("abc") for _ in range(r.randrange(30))]
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        want = {j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert quality.repeated_words(words) == len(want)


def test_customers_are_seated_by_their_exact_distribution():
    more = language_model.one_more_table(60)
    for customers in (2, 7, language_model.EXACT, 60):
        for to_above, above in ((1.0, 0.001), (50.0, 0.01), (1000.0, 0.01)):
            t = np.arange(1, customers)
            weights = np.append(1, np.cumprod((to_above + language_model.DISCOUNT * t) * above * more[customers, 1:customers]))
            want = weights @ np.arange(1, customers + 1) / weights.sum()
            luck = (np.arange(4000) * 0.6180339887498949) % 1
            got = language_model.seated(np.full(4000, customers), np.full(4000, to_above), np.full(4000, above), luck)
            assert abs(got.mean() - want) < 0.03 * want


def test_ways_to_sit_equal_all_seatings():
    def seatings(sizes, left):  # total weight by number of tables, one customer after the other
        if not left:
            return Counter({len(sizes): 1.0})
        found = seatings([*sizes, 1], left - 1)
        for i, size in enumerate(sizes):
            for t, weight in seatings([*sizes[:i], size + 1, *sizes[i + 1 :]], left - 1).items():
                found[t] += weight * (size - language_model.DISCOUNT)
        return found

    more = language_model.one_more_table(6)
    for n in range(2, 7):
        ways = seatings([1], n - 1)
        assert all(more[n, t] == pytest.approx(ways[t + 1] / ways[t]) for t in range(1, n))


def test_equal_texts_get_equal_scores_in_all_blocks(spark):
    rows = [(i, f"{text(i % 20, 30)} {text(i % 7, 5)}") for i in range(280)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = language_model.scores(df, F.lit(True)).join(df, "doc_id").groupBy("text").agg(F.count_distinct(F.round("score", 6)).alias("n"))
    assert found.count() == 140 and found.where("n > 1").count() == 0
