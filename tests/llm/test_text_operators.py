"""Text operators against brute force on small made-up texts, odd ones included."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from dwellgrid.llm import decontamination, languages, near_duplicates, personal_data, repeated_text
from dwellgrid.llm.piece_transducer import PieceTransducer, decode_documents, encode_documents
from dwellgrid.llm.token_counts import count_tokens

DOCS = "doc_id long, text string, bands string"  # ``bands`` clashes with a name the operators use inside


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_texts():
    rng = random.Random(1)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choices(words, k=120) for _ in range(12)]
    out = [None, "", "  \n", "one", "one", "One two"]
    for text in base:
        for edits in (0, 0, 1, 3, 6, 12):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(120)] = rng.choice(words)
            out.append(" ".join(copy))
    return out


def all_pairs(texts, percent=85):
    """The size of each text's shingle set and the first text that links reach from it."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    links = [(a, b) for b, y in enumerate(sets) for a, x in enumerate(sets[:b]) if x and y and 100 * len(x & y) >= percent * len(x | y)]
    label, before = list(range(len(texts))), None
    while label != before:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return [len(s) for s in sets], label


def large_family():
    """Copies of one text with up to nine words changed, left out or added, often the same ones."""
    rng = random.Random(8)
    original = [f"w{k}" for k in range(120)]
    out = []
    for _ in range(400):
        copy = list(original)
        for _ in range(rng.randrange(10)):
            at = rng.choice([7, 50, rng.randrange(len(copy))])
            copy[at:at + rng.randrange(2)] = rng.choice([[], ["new"], [f"n{rng.randrange(40)}"]])
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("made", [near_texts, large_family])
def test_near_duplicates_equal_all_pairs(spark, made):
    texts = made()
    sizes, label = all_pairs(texts)
    found = near_duplicates.near_duplicates(table(spark, texts), near_duplicates.NearDuplicateRule(3, 85)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (k, n, label[k], label[k] == k) for k, n in enumerate(sizes)]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(60)) for c in "ab")
    rows = [(1, one), (1, two), (2, two + " more"), (3, one), (3, one), (None, one + " more"), (None, "alone here now")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(
        [(1, 1), (1, 1), (2, 1), (3, 1), (3, 1), (None, 1), (None, None)], key=str)


def test_near_duplicates_broadcast_small_tables_only(spark, monkeypatch):
    name, seen, plausible = "spark.sql.autoBroadcastJoinThreshold", [], near_duplicates._plausible
    before = spark.conf.get(name)
    monkeypatch.setattr(near_duplicates, "_plausible", lambda *args: seen.append(spark.conf.get(name)) or plausible(*args))
    near_duplicates.near_duplicates(table(spark, near_texts()))
    assert set(seen) == {"1m"} and spark.conf.get(name) == before


def test_pairs_that_share_no_band_are_not_compared(spark):
    """Nodes 1 and 2 met the hub 9 in different bands, nodes 3 and 4 in the same one."""
    bands = spark.createDataFrame([(b, n, 5, 9) for b, n in [(1, 1), (1, 9), (2, 2), (2, 9), (3, 3), (3, 4), (3, 9)]],
                                  "band long, node long, n_shingles long, hub long")
    labels = bands.selectExpr("node", "node as label").distinct()
    pairs = near_duplicates._pairs_across(near_duplicates._unsettled_bands(bands, labels))
    assert [(r.node, r.hub) for r in pairs.collect()] == [(3, 4)]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(table(spark, ["x"]).limit(0)).count() == 0


def test_repeated_strings_equal_a_count_of_all(spark):
    rng = random.Random(5)
    base = "".join(rng.choice("abcdé ") for _ in range(2000))
    texts = [None, "", "x" * 199, "y" * 200, "y" * 200, "w" * 900, base, base[100:900] + "Q" + base[901:1500], base[50:250]]
    texts += ["".join(base[a:a + rng.randint(100, 400)] for a in rng.choices(range(1700), k=4)) for _ in range(15)]
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[k:k + 200] for t in raw for k in range(len(t) - 199))
    expected = []
    for n, t in enumerate(raw):
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if count[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected.append((n, len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    assert sorted(map(tuple, repeated_text.remove_repeats(table(spark, texts)).collect())) == expected


def test_personal_data_spans_and_masks(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "a@b.com_x@c.d a@b..c x@y.z.", "1.2.3.4.5.6.7.8 256.1.1.1", "🙂é a@b.co 4111 1111 1111 1111 ", "+1 (743) 555-3824+44 20 7946 0958",
             "IBAN DE89 3704 0044 0532 0130 00", "call 555-123-4567, code 555-123-4567"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: [("email", 0, 7), ("email", 7, 13), ("email", 21, 26)], 3: [("ip", 0, 7), ("ip", 8, 15)],
                     4: [("email", 3, 9), ("card", 10, 29)], 5: [("phone", 0, 17), ("phone", 17, 33)], 6: [("iban", 5, 32)],
                     7: [("local_phone", 5, 17)]}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, texts)).collect()}
    assert masked[0] is None and masked[4] == "🙂é [email] [card] "


def test_words_near_a_phone_number_count(spark):
    # Made-up numbers; # stands for one that is no phone number, @ for one that is.
    cases = ["phone @ or @", "@ (mobile)", "@, @ and @ (mobile)", "code #, call @", "phone @, ref #, #", "@ or @, no fax",
             "tel @/@", "@ is my mobile", "# or #"]
    texts = [c.replace("#", "555-123-4567").replace("@", "555-123-4567") for c in cases]
    expected = [c.replace("#", "555-123-4567").replace("@", "[local_phone]") for c in cases]
    masked = personal_data.mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in masked] == expected
    found = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [len(r.spans) for r in found] == [c.count("[") for c in expected]


def test_changed_benchmark_questions_are_found(spark):
    question = "Anna had 12 apples and gave 3 of them to Bob who paid 12 dollars in cash today"
    texts = [None, "", f"so: {question} ok", question.upper(), question.replace("12", "7").replace("Anna", "Zoe"), "Zoe had 7 pears"]
    items = spark.createDataFrame([(1, question, 0), (2, None, 0), (3, "x", 0)], "item_id long, text string, hash int")
    found = decontamination.contaminated(table(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (3, 1), (4, 1)]
    assert decontamination.contaminated(table(spark, texts).limit(0), items).count() == 0


def test_longer_names_and_other_units_are_found(spark):
    question = "a train leaves Boston at noon and needs 5 hours to come back to Boston if it has 2 engines"
    there = question.replace("Boston", "New York")
    texts = [there, question.replace("hours", "days"), there.replace("5 hours", "9 h"), question.replace("Boston", "Jean-Luc\nPicard"),
             question.replace("train leaves", "bus quits").replace("come back", "return")]
    items = spark.createDataFrame([(1, question), (2, "Anna sells red apples and green pears to Bob")], "item_id long, text string")
    texts += ["Then Anna sells red apples and green pears to Bob Smith"]
    found = decontamination.contaminated(table(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 1, 1), (1, 1, 1), (2, 1, 3), (3, 1, 1), (5, 2, 0)]
    aligned = table(spark, texts + ["Ann-Bob 12Kg McDonald's 5 m-7 °C xBob É. Fox\n\nDay 3 ft"]).select(
        decontamination.template_words("text").alias("w"), decontamination.template_values("text").alias("v"))
    assert all(len(r.w) == len(r.v) for r in aligned.collect())


def test_short_benchmark_items_are_found(spark):
    # Made-up items with few words, few plain words, or none.
    items = ["What is 12 + 7?", "Paris", "3 4 5 6 7 8", "add 3 to 4", "?!"]
    texts = ["q: what is 12 + 7? a: 19", "12 + 7 is what", "in PARIS now", "1 3 4 5 6 7 8 9", "3 4 5 6 7 9", "so add 5 to 9 now", "add 5", "?!"]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contaminated(table(spark, texts), rows).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 0, 0), (2, 1, 0), (3, 2, 0), (5, 3, 2)]


def test_pieces_equal_the_library(spark):
    import sentencepiece
    rng = random.Random(2)
    texts = [None, "", " ", " " * 37 + "x", "日本語 text", "²..a 3.5²", "x" * 300, "🙂🙂 ok\r\n"]
    texts += ["".join(rng.choices("ab  thein.,²3\n", k=40)) for _ in range(200)]
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = decode_documents(encode_documents(table(spark, texts), model), model).orderBy("doc_id").collect()
    assert [r.piece_ids for r in rows] == [library.encode(t or "") for t in texts]
    assert all(r.round_trip and r.decoded == (r.text or "") for r in rows)
    assert PieceTransducer(model).decode(PieceTransducer(model).encode("a▁b")) == "a b"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])  # the second keeps white space
def test_token_counts_equal_the_library(spark, name):
    with open(tokenizer(name), encoding="utf-8") as f:
        model = f.read()
    rng = random.Random(5)
    texts = [None, "", "a<|endoftext|>b " * 60, "x" * 2000, "it's'll " * 100, "é ́" * 300, "日本" * 900, "Hello wörld " * 200,
             " two  spaces\n\n and\tmore ", "a" + " " * 900 + "b" + "\n" * 700]
    texts += ["".join(rng.choices(["a", "it's", " ", "  ", "\n", "\t", "é", "山", "12", ".", " " * 90], k=400)) for _ in range(30)]
    library = Tokenizer.from_str(model)
    expected = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    for settings in ({}, {"chunk": 300, "overlap": 140, "guard": 32}):
        rows = count_tokens(table(spark, texts), model, limit=500, **settings).orderBy("doc_id").collect()
        assert [r.n_tokens for r in rows] == expected
        assert [r.over_limit for r in rows] == [n > 500 for n in expected]


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_language_accuracy_on_held_out_texts(spark, labelled):
    from pyspark.sql import functions as F
    model = languages.train(labelled.where("doc_id % 2 = 0"), sample=300)
    none = F.lit(None).cast("string")
    found = languages.identify_languages(labelled.where("doc_id % 2 = 1"), model, F.col("text"), none, none)
    right, total = found.agg(F.count_if(F.col("language") == F.col("lang")), F.count("*")).first()
    assert right / total > 0.95
    odd = languages.identify_languages(table(spark, [None, "", " ", "12345"]), model, F.col("text"), none, none)
    assert [r.language for r in odd.orderBy("doc_id").collect()][:3] == [None, None, None]


def test_rare_and_missing_language_labels(spark, labelled):
    from pyspark.sql import functions as F
    # Made-up Greek texts, far under one percent of the table.
    greek = ["η γλώσσα του κειμένου είναι ελληνική και το κείμενο είναι μικρό", "το κείμενο είναι και αυτό μικρό και η γλώσσα ελληνική"]
    rare = spark.createDataFrame([(10**6 + k, t, "el") for k, t in enumerate(greek)], "doc_id long, text string, lang string")
    docs, none = labelled.select("doc_id", "text", "lang").unionByName(rare), F.lit(None).cast("string")
    noise = spark.createDataFrame([(-1, "qxz jvkq wzzx qqj xkcd zzqv " * 9, None)], docs.schema)
    found = languages.identify_languages(docs.where("doc_id >= 1000000").union(noise), languages.train(docs), F.col("text"), none, none)
    assert {r.doc_id: r.language for r in found.collect()} == {10**6: "el", 10**6 + 1: "el", -1: None}
    # The model does not know Greek, so the declaration decides.
    known = languages.train(labelled, sample=100)
    found = languages.identify_languages(rare.union(noise), known, F.col("text"), F.col("lang"), none)
    assert {r.doc_id: r.language for r in found.collect()} == {10**6: "el", 10**6 + 1: "el", -1: None}
    for unlabelled in (docs.limit(0), rare.withColumn("lang", none)):
        found = languages.identify_languages(rare, languages.train(unlabelled), F.col("text"), none, none)
        assert [r.language for r in found.collect()] == [None, None]
