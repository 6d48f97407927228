"""Near-duplicates, benchmark passages, personal data, toxicity and languages on made-up documents."""

import random
import re

import numpy as np
import pytest
import xxhash

from corpus_pipeline import drop_near_duplicates, set_language
from walletlake.llm.decontamination import find_benchmark_text
from walletlake.llm.language_id import identify_language
from walletlake.llm.personal_data import find_personal_data, find_spans, luhn, mod97
from walletlake.llm.simhash import Forest, fingerprint, link_large, link_small, near_duplicates
from walletlake.llm.toxicity import score_toxicity


def bitwise_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (int(prints[i]) ^ int(prints[j])).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints():
    for text in ["", "One", "one two three", "A b c d E f g", "Été x y z \x1c w q " * 3]:
        assert fingerprint(text.encode()) == bitwise_fingerprint(text)


@pytest.mark.parametrize("size", [20, 300])
def test_links_connect_what_all_pairs_connect(size):
    rng = np.random.default_rng(size)
    base = rng.integers(0, 1 << 64, 4, np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 5), np.uint64)) for _ in range(size)])
    prints = np.unique(base[rng.integers(0, 4, size)] ^ flips)
    docs, forest = np.arange(len(prints)), Forest()
    if size > 31:
        link_large(prints, docs, 4, forest)
    else:
        link_small(prints, np.zeros(len(prints)), docs, 4, forest)
    assert [forest.root(i) for i in docs.tolist()] == components(prints, 4)
    assert len(forest.links) < len(prints)


def test_near_duplicates_of_odd_texts(spark, odd_docs):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(odd_docs).collect()}
    assert found[2] == found[3] == ("0" * 16, 2)
    assert found[6] == found[1] and found[1][1] == 1
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_benchmark_passages(spark, odd_docs):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"É! {passage.upper().replace(' ', ', ')}; end"), (2, passage[:40]), (3, None), (4, "Short ITEM.")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, passage), (10, passage), (11, "short item"), (12, None), (None, "end"), (13, "?!")],
                                  "item_id long, text string")
    rows = {r.doc_id: r for r in find_benchmark_text(docs, items).collect()}
    hit, = rows[1].hits
    text = docs.where("doc_id = 1").first().text
    assert text[hit.start:hit.end] == passage.upper().replace(" ", ", ") and rows[1]["items"] == ["10"]
    assert (hit.first_word, hit.end_word, rows[1].n_words) == (1, 13, 14)
    assert rows[2].hits == rows[3].hits == [] and rows[3].n_words == 0
    assert rows[4]["items"] == ["11"]
    assert find_benchmark_text(odd_docs, items.limit(0)).where("size(hits) > 0").count() == 0


def test_personal_data_spans():
    # All values are made up for the test.
    text = "Mail a.b@c-d.example.org, call +54 (11) 5555-0199, host 10.0.0.255 not 10.0.0.256, card 4539 1488 0343 6467."
    assert [(s.kind, text[s.start:s.end]) for s in find_spans(text)] == [
        ("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+54 (11) 5555-0199")]
    assert [s.kind for s in find_spans("IBAN DE89 3704 0044 0532 0130 00")] == ["iban"]
    assert find_spans("IBAN DE88 3704 0044 0532 0130 00") == []
    assert find_spans("order 123-45-6789") == [] and len(find_spans("SSN 123-45-6789")) == 1
    assert luhn("79927398713") and not luhn("79927398710") and mod97("GB82WEST12345698765432")
    assert find_spans("1" * 200_000 + "." * 1000 + "@" * 1000 + "+1" + "(" * 100_000) == []


def test_account_numbers_end_where_their_country_says():
    # Example numbers from the IBAN registry, in sentences made up for the test.
    spanish, austrian, german = "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "DE89370400440532013000"
    for text, accounts in [(f"Pay {spanish} EUR 20", [spanish]), (f"{austrian} BIC BKAUATWW", [austrian]),
                           (f"{austrian} {spanish} {german} PAID", [austrian, spanish, german]),
                           (f"REF AB12 3456 7890 {spanish}", [spanish]), (f"{german}1", []), (spanish[:-5], [])]:
        assert [text[s.start:s.end] for s in find_spans(text) if s.kind == "iban"] == accounts


def test_personal_data_is_masked(spark, odd_docs):
    docs = odd_docs.limit(0).union(spark.createDataFrame([(9, "to x@y.example now", "en", "s", "x", 5, 7), (10, None, "", "", "", 0, 0)], odd_docs.schema))
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert rows[9].masked_text == "to <EMAIL> now" and rows[9].hits == 7 and rows[10].masked_text is None
    assert find_personal_data(odd_docs).count() == odd_docs.count()


def corpus(rng, n):
    words = ["garden", "window", "bridge", "yellow", "morning", "station", "letter", "summer", "river", "paper"]
    return [" ".join(rng.choices(words, k=30)) for _ in range(n)]


def test_toxicity_sees_through_disguise(spark):
    rng = random.Random(3)
    texts = corpus(rng, 200)
    toxic = [i % 5 == 0 for i in range(200)]
    texts = [f"{text} idiot {text}" if bad else text for text, bad in zip(texts, toxic)]
    more = ["what an 1d10t", "you i d i o t", "such an idiooot", "a yellow morning", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert all((score[i] >= 0.3) == bad for i, bad in enumerate(toxic))
    assert [score[200 + i] >= 0.3 for i in range(6)] == [True, True, True, False, False, False]
    assert score_toxicity(docs, labels.limit(0)).where("score >= 0.3").count() == 0
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_language_overrules_a_wrong_declaration(spark):
    rng = random.Random(4)
    german = ["straße", "fenster", "brücke", "morgen", "zeitung", "sommer", "fluss", "schule", "können", "zwischen"]
    rows = [(i, text, "en", "a.example", "example") for i, text in enumerate(corpus(rng, 60))]
    rows += [(100 + i, " ".join(rng.choices(german, k=30)), "de", "b.example", "example") for i in range(60)]
    rows += [(200, " ".join(german), "en", None, None), (201, None, "en", "a.example", "example"), (202, "12 34", None, None, None)]
    schema = "key long, text string, declared string, host string, suffix string"
    found = {r.key: r for r in identify_language(spark.createDataFrame(rows, schema)).collect()}
    assert {found[i].language for i in range(60)} == {"en"} and {found[100 + i].language for i in range(60)} == {"de"}
    assert found[200].language == "de" and found[201].language == found[202].language == "und"
    assert identify_language(spark.createDataFrame([], schema)).count() == 0


def test_languages_of_one_script_and_rare_languages(spark):
    rng = random.Random(5)
    words = {"en": "garden window bridge yellow morning station letter summer river paper",
             "ru": "этот город улица вечер который сегодня человек большой работа время",
             "uk": "цей місто вулиця вечір який сьогодні людина великий робота час",
             "hi": "यह शहर सड़क शाम आज आदमी बड़ा काम समय पानी", "th": "เมือง ถนน เย็น วันนี้ คน ใหญ่ งาน เวลา น้ำ บ้าน"}
    def text(lang, n=30):
        return " ".join(rng.choices(words[lang].split(), k=n))
    rows = [(1000 * i + j, text(lang), lang, "a.example", "example") for i, lang in enumerate(words) for j in range(900 if lang == "en" else 40)]
    greek = "αυτός πόλη δρόμος βράδυ σήμερα άνθρωπος μεγάλος δουλειά"
    odd = [(text("uk"), "ru", "uk"), (text("ru"), "uk", "ru"), (text("hi"), "th", "hi"), (text("th"), None, "th"),
           (greek, "el", "el"), (greek, None, "und"), ("jardin fenêtre pont jaune matin", "fr", "fr"), ("12 ❤️", "fr", "und")]
    rows += [(9000 + i, found, said, "a.example", "example") for i, (found, said, _) in enumerate(odd)]
    schema = "key long, text string, declared string, host string, suffix string"
    found = {r.key: r.language for r in identify_language(spark.createDataFrame(rows, schema)).collect()}
    assert [found[9000 + i] for i in range(len(odd))] == [right for _, _, right in odd]
    assert all(found[key] == said for key, _, said, *_ in rows[:1060])
    few = {r.key: r.language for r in identify_language(spark.createDataFrame(rows[-4:], schema)).collect()}
    assert sorted(few.values()) == ["el", "fr", "und", "und"]


def test_stages_with_repeated_and_missing_ids(spark):
    rng = random.Random(6)
    german = ["straße", "fenster", "brücke", "morgen", "zeitung", "sommer", "fluss", "schule", "können", "zwischen"]
    english = corpus(rng, 45)
    rows = [(i, text, "en", "a") for i, text in enumerate(english[:40])]
    rows += [(100 + i, " ".join(rng.choices(german, k=30)), "de", "b") for i in range(40)]
    odd = [(500, english[40], "de", "a"), (500, " ".join(german * 3), "en", "b"), (500, "12 34", "en", "a"),
           (None, english[41], "en", "a"), (None, english[41], "en", "a"), (501, english[42], "en", "a"), (501, english[42], "en", "a"),
           (503, english[43], "en", "a"), (502, english[43], "en", "a"), (None, english[43], "en", "a")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")
    judged = set_language(spark, docs, "")
    assert judged.count() == docs.count() - 1
    assert sorted((r.text, r.lang) for r in judged.where("doc_id = 500").collect()) == sorted(
        [(english[40], "en"), (" ".join(german * 3), "de")])
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, judged, "").collect()]
    assert [[i for i, text in kept if text == english[n]] for n in (41, 42, 43)] == [[None], [501], [502]]
