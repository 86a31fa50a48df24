"""Rules, secrets, benchmark leaks, personal data and the two learned models."""

import pytest

from farebox.llm import class_model, decontamination, personal_data, quality_classifier, quality_rules, secret_scan


def test_rules_measure_repeats(spark):
    texts = ["a b c d e f g h a b c d e f g h i", " ".join(map(str, range(40))), "x\n\nx\n x\nx", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_repeat_words, r.n_dup_lines, r.kept) for r in quality_rules.judge(rows).collect()}
    assert got == {0: (17, 16, 0, False), 1: (40, 0, 0, False), 2: (4, 0, 2, False), 3: (0, 0, 0, False)}


def test_rules_keep_prose_and_order_is_no_matter(spark, odd_documents):
    prose = "It was a quiet morning in the harbour and nobody had seen the ferry leave before the fog came down over the water."
    judged = quality_rules.judge(spark.createDataFrame([(1, prose), (2, "## $$ ** " * 3 + "%% && a" * 20)], "doc_id long, text string"))
    assert dict(judged.select("doc_id", "kept").collect()) == {1: True, 2: False}
    assert quality_rules.judge(odd_documents).count() == 10
    assert quality_rules.judge(odd_documents.limit(0)).count() == 0


def found(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(x.kind, texts[r.doc_id][x.start : x.end]) for x in r.secrets] for r in secret_scan.scan(rows).collect()}


def test_weak_parts_count_only_beside_their_complements(spark):
    # All credentials here are made up for the test.
    key, opaque = "AKIA" + "Q7" * 8, "Zx9" * 14
    got = found(
        spark,
        f"\U0001f600 user: bob then password = 'hunter22' at https://db.example.com:8080",
        "user: bob reads https://example.com",
        f"{key} {opaque}",
        opaque,
        f"{key} " + "far " * 100 + opaque,
        "secret=token : abcdefgh",
    )
    assert got[0] == [("login", "user: bob"), ("assign", "password = 'hunter22"), ("endpoint", "https://db.example.com:8080")]
    assert got[1] == [] and got[3] == [] and got[5] == []
    assert got[2] == [("access", key), ("opaque", opaque)] and got[4] == [("access", key)]


def test_redacting_masks_overlapping_secrets_once(spark, odd_documents):
    text = "a token = \"" + "0123456789abcdef" * 2 + "\" b"  # made up for the test
    rows = spark.createDataFrame([(1, text, "k"), (2, None, "k")], "doc_id long, text string, secrets string")
    assert sorted(map(tuple, secret_scan.redact(rows).collect())) == [(1, 'a [secret]" b', "k"), (2, None, "k")]
    assert secret_scan.redact(odd_documents).count() == 10
    assert secret_scan.scan(odd_documents).count() == 10 and secret_scan.scan(odd_documents.limit(0)).count() == 0


def test_leaks_are_found_through_substitutions(spark, odd_documents):
    item = "which of the following rivers flows through the largest number of capital cities in europe today"
    changed = item.replace("largest", "greatest").replace("capital", "major")
    rows = [(1, f"Quiz night! {item.upper()}? Answer below."), (2, f"intro {changed} outro"), (3, "which of the following is a river"), (4, None), (None, item)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, item), (9, "too short"), (10, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_equal for r in decontamination.contaminated(documents, benchmark).collect()}
    assert got == {(1, 7): 16, (2, 7): 14, (None, 7): 16}
    assert sorted(r.doc_id for r in decontamination.without_contaminated(documents, benchmark).collect()) == [3, 4]
    clean = decontamination.without_contaminated(odd_documents, benchmark.limit(0))
    assert clean.columns == odd_documents.columns and clean.count() == 10


@pytest.mark.parametrize(
    "text, expected",
    [
        ("mail a.b@c.example.org, or x@y", ["email"]),
        ("10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8", ["ip", "ip", "ip"]),
        ("4111 1111 1111 1111 but not 4111 1111 1111 1112", ["card"]),
        ("+1 (555) 010-9999", ["phone"]),
        ("@" * 50 + "+" * 50, []),
    ],
)
def test_exact_personal_data(text, expected):
    assert [personal_data.KINDS[kind] for _, kind, _ in personal_data.exact_spans(text)] == expected


def test_labelers_agree_on_names(spark, odd_documents):
    # Invented people in invented sentences.
    names = ["Maria Keller", "John Porter", "Peter Lang", "Anna Weiss", "Laura Stone"]
    told = [f"yesterday my name is {x} was said aloud" for x in names] * 20
    other = ["we went home. Green Hills are nice", "the end. Old Town was full"] * 60
    rows = spark.createDataFrame(list(enumerate(told + other)), "doc_id long, text string")
    got = {r.doc_id: [x.kind for x in r.spans] for r in personal_data.find(rows).collect()}
    assert all(got[i] == ["person"] for i in range(len(told))) and not any(got[i] for i in range(len(told), len(rows.collect())))
    assert personal_data.find(odd_documents).count() == 10 and personal_data.find(odd_documents.limit(0)).count() == 0


def test_classifier_learns_and_scores_odd_texts(spark, odd_documents):
    good, bad = "the river was calm and the boats came home", "buy $$$ now !!! click win cash $$$ free"
    rows = [(i, " ".join((good if i % 2 else bad).split()[i % 3 :]) + f" {i}") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = quality_classifier.fit(documents, labels, "quality")
    scored = documents.select("doc_id", quality_classifier.score(documents["text"], model).alias("score")).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored) >= 98
    scores = odd_documents.select(quality_classifier.score(odd_documents["text"], model)).collect()
    assert len(scores) == 10 and all(0 <= r[0] <= 1 for r in scores)
    untrained = quality_classifier.fit(documents, labels.limit(0), "quality")
    assert documents.select(quality_classifier.score(documents["text"], untrained)).first()[0] == 0.5


def test_class_model_is_a_distribution_and_beats_word_counts(spark, odd_documents):
    import random

    rng = random.Random(5)
    groups = [[f"{kind}{i}" for i in range(30)] for kind in ("noun", "verb", "place")]
    texts = [" ".join(rng.choice(groups[i % 3]) for i in range(60)) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, counts = class_model.train(df.where("doc_id < 200").select("text"))
    total = (10 ** model.transitions).sum(axis=1)
    assert abs(total - 1).max() < 1e-6
    held_out = class_model.score(df.where("doc_id >= 200"), model, counts, ["doc_id"]).agg({"score": "sum", "base_score": "sum"}).first()
    assert held_out["sum(score)"] > 0.9 * held_out["sum(base_score)"]
    rows = class_model.score(odd_documents, model, counts, ["doc_id"]).collect()
    assert len(rows) == 10 and {r.n_tokens for r in rows if r.doc_id in (2, 3, 4)} == {1}
    empty, none = class_model.train(df.limit(0).select("text"))
    assert {r.n_known for r in class_model.score(odd_documents, empty, none, ["doc_id"]).collect()} == {0}


def test_words_of_one_use_share_a_class_whatever_their_ending(spark):
    import random

    # Invented words, more than the clustering takes as units; each kind follows a word of its own.
    rng = random.Random(9)
    kinds = [[f"{kind}{rng.getrandbits(40):x}" for _ in range(1_000)] for kind in "xy"]
    texts = [" ".join(f"{'the' if i % 2 else 'to'} {x}" for x in rng.sample(kinds[i % 2], 100)) for i in range(200)]
    _, words = class_model.train(spark.createDataFrame([(x,) for x in texts], "text string"))
    classes = {bytes(r.word).decode(): r["class"] for r in words.where(f"n >= {class_model.LEAST}").collect()}
    rarer = [{classes[x] for x in own if x in classes} for own in kinds]
    assert not rarer[0] & rarer[1]


def test_leaks_are_found_through_insertions_and_in_long_quotes(spark):
    words = [f"word{i * 37 % 101}" for i in range(59)]  # a made-up benchmark item
    item, half = " ".join(words), " ".join(words[:29])
    rows = [(1, half + " really " + " ".join(words[29:])), (2, half + " " + " ".join(words[30:])), (3, "so: " + " ".join(words[10:44])), (4, " ".join(words[:12]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(documents, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id: r.n_equal for r in found.collect()} == {1: 59, 2: 58, 3: 34}


def test_account_numbers_are_found_whole_and_without_a_cue(spark):
    # Example numbers from public format descriptions, in sentences made up for the test.
    accounts = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606", "NL91ABNA0417164300", "NO9386011117947", "123-45-6789"]
    told = [f"we wrote {x} on the form" for x in accounts] + ["send it to BE68 5390 0754 7034 OR wait"]
    other = [f"about {1_000_000 + i} people came in 1990 12" for i in range(200)]
    rows = spark.createDataFrame(list(enumerate(told + other)), "doc_id long, text string")
    got = {r.doc_id: [(told + other)[r.doc_id][x.start : x.end] for x in r.spans] for r in personal_data.find(rows).collect()}
    assert [got[i] for i in range(len(told))] == [[x] for x in [*accounts, "BE68 5390 0754 7034"]]
    assert not any(got[i] for i in range(len(told), len(got)))
