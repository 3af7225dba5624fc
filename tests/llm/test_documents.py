"""Corpus operators on documents, each against a plain computation."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from gridflow.llm import contamination, packing, quality, sharding, simhash, surrogates, tokens, toxicity
from gridflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string, slot int"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: null, empty, white space, odd characters, special strings, very long."""
    rng = random.Random(3)
    words = ["".join(rng.choices(["th", "an", "er", "on", "é", "ß"], k=rng.randint(1, 4))) for _ in range(400)]
    plain = [" ".join(rng.choices(words, k=rng.randint(1, 300))) + "." for _ in range(30)]
    return [None, "", " \n ", "a", "x  y\n\n z ", "don't I'LL", "a\x1cb c", "a<|endoftext|>b", "É ñ́ 12 3.5, ok|no", "q" * 5000, " ".join(rng.choices(words, k=9000)), *plain, plain[0], plain[1]]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    """The odd texts with a null key, a repeated row, and columns whose names the operators use themselves."""
    rows = [(i, t, "fp", 1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, (None, "no key here", "fp", 1), rows[12], rows[12]], SCHEMA)


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(900, i) for i in range(400, 500)]
    low = {n: n for pair in links for n in pair}
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["low"] for r in found.collect()} == {n: m for n, m in low.items() if n != m}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(spark, docs):
    rows = docs.collect()
    found = simhash.simhash_groups(docs).collect()
    prints = {_plain_fingerprint(r["text"]) for r in rows}
    assert sorted(r["fingerprint"] for r in found) == sorted(f"{_plain_fingerprint(r['text']):016x}" for r in rows)
    groups = {p: {p} for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and groups[a] is not groups[b]:
                    both = groups[a] | groups[b]
                    groups.update(dict.fromkeys(both, both))
    ids = {p: [r["doc_id"] for r in rows if r["doc_id"] is not None and _plain_fingerprint(r["text"]) in groups[p]] for p in prints}
    assert all(r["component_id"] == min(ids[int(r["fingerprint"], 16)], default=None) for r in found)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in groups.values()})
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_tree_misses_no_link(monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 64)
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 3000).astype("u8")
    near = prints[:500] ^ (np.uint64(1) << rng.integers(0, 63, 500).astype("u8"))
    cluster = prints[0] ^ (np.uint64(1) << rng.integers(0, 63, 500).astype("u8")) ^ (np.uint64(1) << rng.integers(0, 63, 500).astype("u8"))
    every = np.unique(np.concatenate([prints, near, cluster]))
    tree = simhash.VantageTree(every, len(every), 2)
    met = set()
    for _, own in tree.shards(every):
        for p in own:
            met.update((int(p), int(q)) for q in own[np.bitwise_count(own ^ p) <= 2])
    assert met == {(int(p), int(q)) for p in every for q in every[np.bitwise_count(every ^ p) <= 2]}


def test_tree_copies_little_at_a_billion_fingerprints():
    draw = np.random.default_rng(2).integers(0, 1 << 63, 14_000).astype("u8") * np.uint64(2)
    tree = simhash.VantageTree(draw[:12_000], 10**9, 2)
    assert sum(len(own) for _, own in tree.shards(draw[12_000:])) < 100 * 2000


def test_large_shard_gives_the_same_groups(monkeypatch):
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 63, 2000).astype("u8")
    every = np.unique(np.concatenate([prints, prints[:700] ^ np.uint64(5), prints[:300] ^ np.uint64(20)]))

    def groups(links):
        low = {int(p): int(p) for p in every.view("i8")}
        for _ in range(10):
            for node, root in zip(*links):
                low[node] = low[root] = min(low[node], low[root])
        return low

    whole = groups(simhash._linked(every, 2))
    monkeypatch.setattr(simhash, "SHARD_ROWS", 64)
    assert groups(simhash._shard_links(every, 2)) == whole


def test_token_counts_and_prefixes(spark, docs, odd_texts):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    found = tokens.token_counts(docs, path("byte_bpe_50k.json"), 100).collect()
    assert len(found) == docs.count()
    for row in found:
        if row["doc_id"] is not None:
            text = odd_texts[row["doc_id"]] or ""
            assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
            assert row["over_limit"] == (row["n_tokens"] > 100)
    counts, word = tokens.PrefixCounts(path("byte_bpe_50k.json")), "unbelievabletransformations"
    assert counts.word(word) == [len(library.encode(word[:i]).ids) for i in range(len(word) + 1)]
    text = odd_texts[-1]
    assert all(len(library.encode(counts.cut(text, n)).ids) <= n for n in (0, 1, 7, 50))
    cut = tokens.cut_to_budget(docs, path("byte_bpe_50k.json"), 10)
    assert cut.columns == docs.columns and all(counts.total(r["text"]) <= 10 for r in cut.collect())


def test_packing_gives_back_every_token(spark, docs, odd_texts):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, path("word_bpe_49k.json"), 512, ids=True).toPandas()
    for doc, own in rows.dropna(subset="doc_id").drop_duplicates(["doc_id", "piece"]).groupby("doc_id"):
        own = own.sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*library.encode(odd_texts[int(doc)] or "", add_special_tokens=False).ids, 0]
        assert own["start"].tolist() == [512 * i for i in range(len(own))]
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()][:-1] and own["length"].sum() <= 512
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 512) + 1
    assert packing.pack_documents(docs.limit(0), path("word_bpe_49k.json"), 512).count() == 0


def test_plan_fills_sequences():
    rng = np.random.default_rng(2)
    lengths = np.minimum(256, rng.geometric(0.01, 5000))
    plan = packing.packing_plan(dict(zip(*map(list, np.unique(lengths, return_counts=True)))), 256)
    assert (plan["sequence"] + plan["count"]).max() <= 1.01 * lengths.sum() / 256 + 1


def test_surrogates(spark):
    # Made-up personal data and credentials.
    rows = [
        (1, "Mr. John Smith and Mrs. Ann Smith, bob.7@mail.example.com, +1 (612) 555-4887; SEE 4918187128635271", "", 0),
        (2, "Mr. Smith: BOB.7@mail.example.com or +16125554887 from 50.234.85.130, password=c0e3bbbbd010ec", "", 0),
        (3, "г-жа Анна Петрова. Version 2.0, 12 items", "", 0), (4, None, "", 0), (5, "", "", 0), (None, "clean text", "", 0), (3, "clean text", "", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, found int")
    out = surrogates.replace_personal_data(docs, "key", count="n")
    assert out.columns == [*docs.columns, "n"] and out.count() == len(rows)
    text = {r["doc_id"]: r["text"] for r in out.where("doc_id is not null and text is distinct from 'clean text'").collect()}
    assert text[4] is None and text[5] == "" and out.where("text = 'clean text' and n = 0").count() == 2
    form = re.fullmatch(r"Mr\. ([A-Z]\w+en) ([A-Z]\w+) and Mrs\. ([A-Z]\w+ia) (\w+), (\S+@\S+\.com), \+1 \((\d{3})\) (\d{3})-(\d{4}); SEE (\d{16})", text[1])
    assert form and form[2] == form[4] and "Smith" not in text[1]
    digits = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(form[9]))]
    assert sum(d - 9 * (d > 9) for d in digits) % 10 == 0
    assert text[2].startswith(f"Mr. {form[2]}: {form[5]} or +1{form[6]}{form[7]}{form[8]} from ")
    assert re.search(r"from (\d{1,3}\.){3}\d{1,3}, password=[0-9a-f]{14}$", text[2]) and "50.234.85.130" not in text[2]
    assert re.fullmatch(r"г-жа [А-Я][а-я]+ина [А-Я][а-я]+ко\. Version 2\.0, 12 items", text[3])
    assert surrogates.replace_personal_data(docs.limit(0), "key").count() == 0


def test_whole_secrets_are_replaced(spark):
    # Made-up credentials: dotted, long, with symbols, of symbols only, quoted with spaces.
    secrets = ["eyJhbGciOi.eyJzdWIiOi.SflKxwRJSM", "k3Y" * 1000, "p@ss!w0rd#Long", "!!!!!!!!", "naïve𝒳pass.word"]
    texts = [f"token={s} stays" for s in secrets] + ['password="correct horse\'s battery" stays', "secret: 'abcdefgh$ijkl' stays"]
    out = surrogates.replace_personal_data(spark.createDataFrame([*enumerate(texts)], "id int, text string"), "key")
    for row in out.collect():
        before, after = texts[row["id"]], row["text"]
        assert after.endswith(" stays") and after[:6] == before[:6] and after != before
        assert not set(re.findall(r"\w{3,}", before)) & set(re.findall(r"\w{3,}", after)) - {"token", "password", "secret", "stays"}
    text = {r["id"]: r["text"] for r in out.collect()}
    assert re.fullmatch(r"token=\w{10}\.\w{10}\.\w{10} stays", text[0]) and len(text[1]) == len(texts[1])
    assert re.fullmatch(r'password="[a-z]{7} [a-z]{5}\'[a-z] [a-z]{7}" stays', text[5])


def test_bare_names_follow_titled_ones(spark):
    # Made-up people.
    texts = ["Smith came. Mr. John Smith's dog saw John Smith, and SMITH's car; Johnson and a smith stayed. Ms. Ann Smith-Lee: Smith-Lee, Ann.", "Smith and John have no title here, call 612-555-4887"]
    out = {r["id"]: r for r in surrogates.replace_personal_data(spark.createDataFrame([*enumerate(texts)], "id int, text string"), "key", count="n").collect()}
    form = re.fullmatch(r"(\w+) came\. Mr\. (\w+) (\w+)'s dog saw (\w+) (\w+), and (\w+)'s car; Johnson and a smith stayed\. Ms\. (\w+) (\w+): (\w+), (\w+)\.", out[0]["text"])
    assert form and form[1] == form[3] == form[5] == form[6].capitalize() != "Smith" and form[2] == form[4] != "John"
    assert form[6].isupper() and (form[7], form[8]) == (form[10], form[9]) and out[0]["n"] == 8
    assert out[1]["text"].startswith("Smith and John have no title here, call ") and out[1]["n"] == 1


def test_one_surrogate_for_each_person_and_number(spark):
    # Made-up people and numbers.
    texts = [
        "Dr. Jane Doe met Ms. Jane Doe.", "+1 (612) 555-4887 or 612-555-4887 or 1 (612) 555-4887",
        "Version 10.2.33.4, order 9807915762804490, 2001-10-12 at 12:30:45, dead::beef", "id 078-05-1120, host 2001:db8::ff00:42 and 2001:0DB8:0:0:0:0:0:1",
        "Account number: 12345678901, then GB29 NWBK 6016 1331 9268 19 and account 12345678901", "order 9807915762804490 of Mr. Doe",
    ]
    found = surrogates.replace_personal_data(spark.createDataFrame([*enumerate(texts)], "id int, text string"), "key", count="n")
    out = {r["id"]: r for r in found.collect()}
    text = [out[i]["text"] for i in range(len(texts))]
    person = re.fullmatch(r"Dr\. (\w+ia \w+) met Ms\. (\w+ia \w+)\.", text[0])
    assert person and person[1] == person[2] != "Jane Doe"
    phone = re.fullmatch(r"\+1 \((\d{3})\) (\d{3}-\d{4}) or (\d{3})-(\d{3}-\d{4}) or 1 \((\d{3})\) (\d{3}-\d{4})", text[1])
    assert phone and phone.groups()[:2] == phone.groups()[2:4] == phone.groups()[4:] != ("612", "555-4887")
    assert text[2] == texts[2] and out[2]["n"] == 0
    ids = re.fullmatch(r"id (\d{3}-\d\d-\d{4}), host ([0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{2}) and ([0-9A-F]{4}(:[0-9A-F]+){7})", text[3])
    assert ids and not {"078-05-1120", "2001:db8::ff00:42", "2001:0DB8:0:0:0:0:0:1"} & set(ids.groups()) and out[3]["n"] == 3
    banks = re.fullmatch(r"Account number: (\d{11}), then (GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d) and account (\d{11})", text[4])
    assert banks and banks[1] == banks[3] != "12345678901" and banks[2] not in texts[4]
    assert text[5].startswith("order 9807915762804490 of Mr. ") and not text[5].endswith("Doe") and out[5]["n"] == 1


def test_surrogates_stay_distinct(spark):
    values = spark.range(3000).selectExpr("'family' as kind", "concat('name', id) as value")
    table = surrogates.surrogate_table(values, "key").toPandas()
    assert len(table) == table["value"].nunique() == table["surrogate"].nunique() == 3000
    assert not set(table["surrogate"]) & set(table["value"])


def test_benchmark_passages(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    items = [" ".join(rng.choices(words, k=30)) + "." for _ in range(12)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(60)]
    for i in range(10):
        texts[i] += " " + items[i].upper() + " " + texts[i + 20]
    changed = items[10].split()
    changed[3:20:5] = ["other"] * 4
    texts[30] = texts[30] + " " + " ".join(changed)
    rows = [*enumerate(texts), (None, items[0]), (99, None), (98, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, matches string").drop("matches").withColumnRenamed("doc_id", "item")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (None, "x"), (51, "")], "item_id int, text string")
    found = {(r["item"], m["item"]) for r in contamination.contaminated_passages(docs, bench).collect() for m in r["matches"]}
    assert found == {(i, i) for i in range(10)} | {(30, 10), (None, 0)}
    assert contamination.contaminated_passages(docs, bench.limit(0)).where("size(matches) > 0").count() == 0
    assert contamination.contaminated_passages(docs.limit(0), bench).count() == 0
    again = contamination.contaminated_passages(docs.selectExpr("*", "1 as Matches"), bench.limit(0))
    assert again.columns == [*docs.columns, "matches"] and again.count() == docs.count()


def test_reworded_benchmark_passages(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    items = [" ".join(rng.choices(words, k=40)) for _ in range(20)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(60)]
    for i, item in enumerate(items):
        changed = item.split()
        places = [39, *rng.sample(range(39), (10, 12, 14, 17)[i % 4])]  # the last word always changes
        for at in places:
            changed[at] = rng.choice(words)
        texts[i] += " " + " ".join(changed) + " " + texts[i + 20]
    docs, bench = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"), spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    found = {(r["doc_id"], m["item"]) for r in contamination.contaminated_passages(docs, bench).collect() for m in r["matches"]}
    assert found == {(i, i) for i in range(20)}


def test_latent_space_from_all_passages(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(90)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 400))) for _ in range(40)]
    bench = spark.createDataFrame([(i, " ".join(rng.choices(words[:60], k=30))) for i in range(5)], "item_id int, text string")
    (items,) = contamination._blocks(bench, "item_id", "text", None)
    contamination._fit(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"), items)
    numbers = [items.numbers(t)[1] for t in texts]
    passages = [n[i : i + contamination.WINDOW] for n in numbers for i in range(0, len(n), contamination.WINDOW)]
    every, own = items.vectors([p[p >= 0] for p in passages if (p >= 0).any()]), items.vectors(items.passages()[1])
    whole = own.T @ own + contamination.CORPUS_SHARE * len(own) / len(every) * every.T @ every
    # The space's directions are those that the passages' products only stretch.
    space = items.latent[:-1] / items.idf[:-1, None]
    stretched = whole @ space
    assert space.shape[1] > 40 and abs(stretched - space * (space * stretched).sum(0)).max() < 1e-4


def test_common_words():
    rng = random.Random(6)
    for _ in range(50):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert contamination.common_words(a, b) == table[-1][-1]


def test_shards(spark, docs):
    shards = [f"s{i}" for i in range(7)]
    table = sharding.lookup_table(shards, 1009)
    sizes = np.bincount(table)
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    fewer = sharding.lookup_table(shards[:-1], 1009)
    assert np.mean([a == b for a, b in zip(table, fewer) if a != 6]) > 0.75
    placed = sharding.place_on_shards(docs, shards, ["doc_id", "text"], 1009)
    assert placed.count() == docs.count() and placed.columns == [*docs.columns, "shard"]
    again = sharding.place_on_shards(placed, shards, ["doc_id", "text"], 1009)
    assert again.columns == placed.columns and again.exceptAll(placed).count() == 0
    assert sharding.place_on_shards(placed.limit(0), shards, ["shard"], 1009).count() == 0
    assert placed.groupBy("doc_id", "text").agg({"shard": "min"}).count() == placed.select("doc_id", "text", "shard").distinct().count()


def test_quality_on_held_out_rows(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where("doc_id % 5 != 0"), "id % 5 = 1")
    scored = quality.with_quality(docs, model).join(labels, "doc_id").where("doc_id % 5 = 0")
    right = scored.selectExpr("avg(cast((score >= 0.3) = (quality = 1) as int))").first()[0]
    assert right > 0.93
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "a " * 50_000)], "doc_id long, text string")
    assert quality.with_quality(odd, model).where("score between 0 and 1").count() == 3
    nothing = quality.fit_quality(odd, labels.limit(0), "false")
    assert {r["score"] for r in quality.with_quality(odd, nothing).collect()} == {0.5}


def test_quality_learns_from_all_labelled_rows(spark):
    docs = spark.range(50_000).selectExpr("id as doc_id", "repeat('a ', cast(id % 50 as int)) as text")
    model = quality.fit_quality(docs, docs.selectExpr("doc_id", "doc_id % 2 as quality"), "id % 5 = 1")
    assert abs(model.mean[1] - np.log1p(np.arange(50)).mean()) < 1e-9


def test_toxicity_on_held_out_rows(spark):
    # Invented words stand in for abuse.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    rows = []
    for i in range(600):
        own = rng.choices(words, k=60)
        kind = i % 6
        if kind < 2:
            own.insert(rng.randrange(60), ("zorkish", "plumful")[kind] + rng.choice(["", ".", "ly"]))
        rows.append((i, " ".join(own), int(kind == 0), int(kind < 2)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows], "doc_id long, zork int, bad int")
    chain = toxicity.fit_toxicity(docs, labels.where("doc_id % 4 != 0"), {"zork": "zork = 1", "bad": "bad = 1"})
    scored = toxicity.with_toxicity(docs.where("doc_id % 4 = 0"), chain).collect()
    assert all((s["bad"] >= 0.5) == bool(rows[s["doc_id"]][3]) and (s["zork"] >= 0.5) == bool(rows[s["doc_id"]][2]) for s in scored)
    odd = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert toxicity.with_toxicity(odd, chain).where("bad < 0.5").count() == 2
    assert toxicity.with_toxicity(odd, toxicity.fit_toxicity(odd, labels.limit(0), {"bad": "bad = 1"})).count() == 2


def test_toxic_kinds_come_from_the_labelled_rows(spark):
    # Invented words stand in for abuse.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    abuse = ["zorkish", "plumful", "крумпель", "wüstling"]
    rows = [(i, " ".join([*rng.choices(words, k=60), *([abuse[i % 8]] if i % 8 < 4 else [])]), int(i % 8 < 4)) for i in range(800)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, bad int")
    chain = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 != 0"), {"bad": "bad = 1"}, kinds=2)
    assert chain.categories == ["kind_1", "kind_2", "bad"]
    scored = toxicity.with_toxicity(docs.where("doc_id % 5 = 0"), chain).collect()
    kinds = {(s["doc_id"] % 8 if s["doc_id"] % 8 < 4 else None, s["kind_1"] >= 0.5, s["kind_2"] >= 0.5, s["bad"] >= 0.5) for s in scored}
    assert len(kinds) == 5 and (None, False, False, False) in kinds
    assert sorted(k[1:] for k in kinds if k[0] is not None) == [(False, True, True)] * 2 + [(True, False, True)] * 2
    nothing = toxicity.fit_toxicity(docs, labels.limit(0), {"bad": "bad = 1"}, kinds=2)
    assert toxicity.with_toxicity(docs, nothing).count() == 800


def test_capitals_whose_lower_case_ends_in_a_combining_mark():
    words, whole = tokens.WordIds(path("word_bpe_49k.json")), Tokenizer.from_file(path("word_bpe_49k.json"))
    for text in ("İKİ. yedi", "İ,", "ABİ!? Ω.", "aß."):
        assert np.frombuffer(words.of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
