import numpy as np

from petrolens.llm.repeated_lines import extend, remove_repeated_lines


def cleaned(spark, rows):
    docs = spark.createDataFrame([(*r, 3, 4) for r in rows], "doc_id long, text string, runs string, row int, doc int")
    result = remove_repeated_lines(docs, count_col="cut")
    assert result.columns == [*docs.columns, "cut"]
    assert {(r.row, r.doc) for r in result.collect()} <= {(3, 4)}
    return {r.doc_id: r.text for r in result.collect()}


def test_a_passage_stays_in_its_first_document_only(spark, prose):
    passage = prose(60)
    own = {k: (prose(40), prose(30)) for k in range(1, 6)}
    rows = [(k, f"{a}\n{passage}\n{b}", "x") for k, (a, b) in own.items()]
    rows.append((6, f"{own[1][1]} {passage.replace('. ', '.' + chr(10))} Tail.", "x"))  # wrapped in other lines
    found = cleaned(spark, rows)
    assert found[1] == rows[0][1]
    for k in range(2, 6):
        assert found[k] == f"{own[k][0]}\n{own[k][1]}"
    assert passage[:100] not in found[6].replace("\n", " ")


def test_short_repeats_and_clean_documents_stay(spark, prose):
    shared = prose(10)
    rows = [(k, f"{prose(50)}\n{shared}\n{prose(50)}", None) for k in range(8)] + [(8, None, None), (9, "", None), (10, "One.", None)]
    assert cleaned(spark, rows) == {k: t for k, t, _ in rows}


def test_a_line_repeated_in_one_document_stays_once(spark, prose):
    line = prose(12)
    assert cleaned(spark, [(1, "\n".join([line] * 400), None)])[1].strip() == line


def test_copies_lose_all_lines_and_empty_tables_work(spark, prose):
    text = prose(300)
    assert cleaned(spark, [(5, text, None), (2, text, None)]) == {2: text, 5: ""}
    assert cleaned(spark, [(2, text, None), (2, text, None)]) == {2: text}
    assert cleaned(spark, []) == {}


def test_a_run_goes_on_where_another_earlier_place_reaches_further():
    earlier, later = (np.frombuffer(text, np.uint8) for text in (b"abcdXdefg", b"abcdefg"))
    assert extend(later, earlier, [(0, 0), (3, 5)]) == [(0, 7)]
    assert extend(later, earlier, [(0, 0), (3, 3)]) == [(0, 4)]
    assert extend(np.frombuffer(b"abYefg", np.uint8), earlier, [(0, 0), (3, 6)]) == [(0, 2), (3, 6)]


def test_near_copies_can_be_left_alike(spark, prose):
    passage, text = prose(60), prose(200).split(". ")
    edited = [[prose(9) if k % 7 == copy else line for k, line in enumerate(text)] for copy in range(1, 4)]
    rows = [(1, f"{prose(80)}\n{passage}"), *((2 + k, ". ".join(x) + "\n" + passage) for k, x in enumerate([text, *edited])), (9, ". ".join(text))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in remove_repeated_lines(docs, copy_share=0.5).collect()}
    assert kept[1] == rows[0][1]
    # The passage goes, what only near copies share stays, and a whole copy goes.
    assert all(kept[2 + k].strip() == ". ".join(x).strip() for k, x in enumerate([text, *edited]))
    assert kept[9] == ""
    assert len(remove_repeated_lines(docs).where("doc_id = 4").first().text) < len(kept[4]) / 3


def test_very_long_texts(spark, prose):
    passage = prose(3000)
    rows = [(1, passage, None), (2, f"{prose(50_000)}\n{passage}", None), (3, "x" * 2_000_000, None), (4, "Same line.\n" * 100_000, None)]
    found = cleaned(spark, rows)
    assert found[1] == passage and found[3] == rows[2][1]
    assert passage[-200:] not in found[2] and len(found[2]) > 40_000 and len(found[4]) < 1000
