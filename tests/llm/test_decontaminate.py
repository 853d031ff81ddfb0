"""Benchmark items found as they are, with new values, and not elsewhere."""

import random

from lakestats.llm import decontaminate
from tests.llm.texts import table, words

ITEM = ("A train leaves the station with Maria on board at 80 km per hour and needs 3 hours to reach "
        "the coast. How far did Maria travel before the train stopped for the night?")
OTHER = ("A train leaves the station with Pedro on board at 120 km per hour and needs 5 hours to reach "
         "the coast. How far did Pedro travel before the train stopped for the night?")
MIXED = OTHER.replace("did Pedro", "did Hans")


def benchmark(spark, *texts):
    return spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)],
                                 "item_id long, text string, doc_id int")


def prose(seed, count=300):
    return " ".join(words(random.Random(seed), count))


def test_templates(spark):
    texts = [f"{prose(1)} {ITEM} {prose(2)}", f"{prose(3)}\n{OTHER}\n{prose(4)}", prose(5), None, "",
             MIXED, ITEM.upper(), " ".join(ITEM.split()[:8])]
    found = decontaminate.contamination_report(table(spark, texts), benchmark(
        spark, "How many?", None, "", ITEM, prose(9, 60))).collect()
    assert {(r.doc_id, r.item_id, r.new_values) for r in found} >= {(0, 3, False), (1, 3, True)}
    assert (6, 3) in {(r.doc_id, r.item_id) for r in found}
    assert not {r.doc_id for r in found} & {2, 3, 4, 5, 7}


def test_upper_case_copies_are_found(spark):
    item = "La. Éai éonle pour an éonqueê aivi ai, éenaitre éoiré anvitre è èenrer le, oueux ñ les paelle."
    found = decontaminate.contamination_report(
        table(spark, [f"ON!! {item.upper()}!! TH", prose(1)]), benchmark(spark, item)).collect()
    assert [r.doc_id for r in found] == [0]


def test_many_items_and_a_full_filter(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "FILTER_BITS", 6)
    items = [prose(k, 40) for k in range(100, 111)]
    docs = table(spark, [f"{prose(k)} {items[k]} {prose(k + 50)}" for k in range(11)] + [prose(77)])
    found = decontaminate.contamination_report(docs, benchmark(spark, *items)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(11)}


def test_clean_rows_stay_whole(spark):
    docs = table(spark, [ITEM, prose(3), None, ""])
    kept = decontaminate.drop_contaminated(docs, benchmark(spark, ITEM))
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 2, 3]
    assert decontaminate.drop_contaminated(docs, benchmark(spark, ITEM).limit(0)).count() == 4
    assert decontaminate.drop_contaminated(docs.limit(0), benchmark(spark, ITEM)).count() == 0


def found_in(item, *texts):
    """Which of the texts the item is found in, each inside other prose."""
    block = decontaminate.Benchmark([(0, item)])
    return [bool(block.matches(f"{prose(21, 80)} {text} {prose(22, 80)}")) for text in texts]


def test_words_put_in_or_left_out_do_not_hide_an_item():
    parts = ITEM.split()
    middle = len(parts) // 2
    assert found_in(ITEM, " ".join([*parts[:middle], "indeed", *parts[middle:]]),
                    " ".join(parts[:middle] + parts[middle + 1:]),
                    OTHER.replace("Pedro", "Anna Lopez"),
                    OTHER.replace("with Pedro", "with Anna Lopez").replace("Pedro", "Anna"),
                    MIXED) == [True, True, True, True, False]


def test_a_long_quote_counts_whatever_its_share():
    item = prose(31, 200)
    assert found_in(item, " ".join(item.split()[90:120]), " ".join(item.split()[90:100])) == [True, False]


def test_copies_are_found_whatever_their_case():
    greek = "Ένα τρένο φεύγει από τον σταθμό και φτάνει στην άλλη πόλη πριν από το βράδυ"
    german = "Wie groß ist die Straße vor dem Haus und wer muss sie im Winter räumen"
    assert found_in(ITEM, ITEM.upper(), ITEM.lower(), ITEM.title()) == [True] * 3
    assert found_in(greek, greek.upper()) == found_in(german, german.upper()) == [True]


def test_items_without_a_template_are_found_by_their_words():
    series = "3, 6, 12, 24, 48, 96, ?"
    title = "The Old Man And The Sea By Ernest Hemingway"
    assert found_in(series, series, "3, 6, 12, 24, 50, 96, ?") == [True, False]
    assert found_in(title, title, title.upper(), "The Young Cat And The Dog By Anna Lopez") == [True, True, False]


def test_short_items_are_found_sign_by_sign():
    assert found_in("12 + 7 = ?", "12 + 7 = ?", "12  +\n7 = ?", "12, 7", "112 + 7 = ?") == [True, True, False, False]
    assert found_in("How many?", "HOW MANY?", "how many people") == [True, False]
    assert found_in("?!", "?!") == [False]
