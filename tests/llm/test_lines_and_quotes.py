"""Boilerplate lines and quoted messages."""

from __future__ import annotations

from collections import defaultdict

from widgetlens.llm.line_dedup import remove_boilerplate
from widgetlens.llm.quotes import conversations


def _pages(lines: dict[str, int]) -> list[tuple]:
    """A page for each site; a line stands on the first n sites."""
    rows = []
    for site in range(40):
        framed = [f"own text {site} a", *[line for line, n in lines.items() if site < n], f"own text {site} b", f"own text {site} c", f"own {site}", "", f"x {site}"]
        rows.append((site, "\n".join(framed), f"site{site}", "kept"))
    return rows


def test_lines_at_and_around_the_threshold(spark):
    lines = {"All rights reserved": 40, "fifteen sites": 15, "fourteen sites": 14}
    rows = _pages(lines) + [(100 + i, f"repeated on one site\nmore {i}\nand {i}", "site0", "kept") for i in range(50)]
    found = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string, line string"), carry=("line",)).collect()}
    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in text.split("\n"):
            sites[line].add(site)
    for doc, text, _, _ in rows:
        kept = [line for line in text.split("\n") if len(sites[line]) < 15 or not line]
        assert found[doc].text == "\n".join(kept) and found[doc].line == "kept"
        assert found[doc].n_removed == len(text.split("\n")) - len(kept)
        assert found[doc].n_lines == sum(1 for line in text.split("\n") if line)


def test_case_and_outer_space_do_not_matter(spark):
    rows = [(i, f"start {i}\n" + (" \tCookie Notice " if i % 2 else "cookie notice") + f"\nend {i}", f"s{i}") for i in range(20)]
    rows += [(100 + i, "cookie notice", f"s{i}") for i in range(3)]
    rows += [(200, None, "s1"), (201, "", None), (None, "a\ncookie notice\nb", None), (200, None, "s1")]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    texts = sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in found if r.doc_id is None or r.doc_id < 2 or r.doc_id >= 100 and r.text is not None)
    assert texts == [(-1, "a\ncookie notice\nb"), (0, "start 0\nend 0"), (1, "start 1\nend 1"), (100, ""),
                     (101, ""), (102, ""), (201, "")]
    assert sum(r.text is None for r in found) == 2 and len(found) == len(rows)
    assert remove_boilerplate(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_inner_space_does_not_matter(spark):
    spaced = ["All rights reserved", "All  rights reserved", "All\trights \u00a0reserved\r"]
    rows = [(i, f"own text {i}\n{spaced[i % 3]}\nmore  {i}", f"s{i}") for i in range(18)]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: f"own text {i}\nmore  {i}" for i in range(18)}


def test_pages_copied_to_the_same_sites_lose_what_they_share(spark):
    rows = [(15 * page + i, f"story {page}\nshare this page", f"s{i}") for page in range(15) for i in range(15)]
    rows += [(1000 + 14 * page + i, f"tale {page}\nfourteen sites", f"s{i}") for page in range(30) for i in range(14)]
    rows += [(2000 + 30 * page + i, f"news {page}\nfourteen texts", f"s{i}") for page in range(14) for i in range(30)]
    found = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {doc: text.replace("\nshare this page", "") for doc, text, _ in rows}


def test_short_pages_lose_their_frame_and_copied_texts_keep_their_lines(spark):
    frame = "Home\nMenu\n{}\nImprint"
    rows = [(i, frame.format(f"own text {i}"), f"s{i}") for i in range(20)] + [(50, "Home\nMenu\nImprint", "s1")]
    rows += [(100 + i, "a story\nthat many\nsites print", f"s{i}") for i in range(20)]
    # Each of these pages is copied to all sites; the line they share is boilerplate, the others are not.
    rows += [(1000 + 20 * page + i, f"story {page}\nfrom the agency", f"s{i}") for page in range(200) for i in range(20)]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i] == (f"own text {i}", 3) for i in range(20)) and found[50] == ("", 3)
    assert all(found[100 + i] == ("a story\nthat many\nsites print", 0) for i in range(20))
    assert all(found[1000 + 20 * page] == (f"story {page}", 1) for page in range(200))


def test_replies_are_linked_ordered_and_lose_their_quotes(spark):
    # Messages made up for this test.
    rows = [
        ("t", 1, 1, "ann", "Does the pump fit?\nI have the old model."),
        ("t", 2, 2, "bo", "> does the  pump fit?\n> I have the old model.\nYes, with an adapter."),
        ("t", 3, 3, "ann", ">> Does the pump fit?\n>> I have the old model.\n> Yes, with an adapter.\nThanks!"),
        ("t", 4, 4, "cy", "> Yes, with an adapter.\nWhich one?"),
        ("t", 5, 5, "di", "> Nobody wrote this.\nHello?"),
        ("u", 1, 1, "ann", "> Yes, with an adapter.\nAnother topic."),
        ("t", 2, 2, "bo", "> does the  pump fit?\n> I have the old model.\nYes, with an adapter."),
        ("t", 6, 6, None, None), (None, 7, 7, "x", "y"), ("t", None, 7, "x", "y"),
    ]
    found = conversations(spark.createDataFrame(rows, "topic string, message_id long, sent long, role string, text string")).collect()
    got = {(r.topic, r.message_id): (r.conversation_id, r.depth, r.parent_id, r.n_quoted, r.n_linked, r.text) for r in found}
    assert got == {
        ("t", 1): (1, 0, None, 0, 0, "Does the pump fit?\nI have the old model."),
        ("t", 2): (1, 1, 1, 1, 1, "Yes, with an adapter."),
        ("t", 3): (1, 2, 2, 2, 2, "Thanks!"),
        ("t", 4): (1, 2, 2, 1, 1, "Which one?"),
        ("t", 5): (5, 0, None, 1, 0, "Hello?"),
        ("t", 6): (6, 0, None, 0, 0, ""),
        ("u", 1): (1, 0, None, 1, 0, "Another topic."),
    }
    assert [(r.topic, r.message_id) for r in found] == [("t", 1), ("t", 2), ("t", 3), ("t", 4), ("t", 5), ("t", 6), ("u", 1)]


def test_quotes_of_a_part_are_linked(spark):
    # Messages made up for this test.
    rows = [
        (1, "Hello,\nthe pump leaks.\n\nIt is the old model,\nbought in May.\n\nBye"),
        (2, "Hello,\nmine is loud.\nWhat can I do?\nBye"),
        (3, "> It is the old model, bought\n> in May.\nThen it has a warranty."),
        (4, "> Hello,\n> mine is loud.\nOil it."),
        (5, "> What can I do?\nWait.\n> Nobody wrote this.\nNo."),
        (6, ">> mine is loud.\n> Oil it.\nThat helped."),
    ]
    found = conversations(spark.createDataFrame([("t", i, i, "r", text) for i, text in rows], "topic string, message_id long, sent long, role string, text string"))
    assert {r.message_id: (r.parent_id, r.n_quoted, r.n_linked) for r in found.collect()} == {
        1: (None, 0, 0), 2: (None, 0, 0), 3: (1, 1, 1), 4: (2, 1, 1), 5: (2, 2, 1), 6: (4, 2, 2)}


def test_a_long_chain_of_replies(spark):
    rows = [("t", i, i, "r", (f"> message {i - 1}\n" if i else "") + f"message {i}") for i in range(70)]
    found = conversations(spark.createDataFrame(rows, "topic string, message_id long, sent long, role string, text string"))
    assert [(r.conversation_id, r.depth, r.message_id) for r in found.collect()] == [(0, i, i) for i in range(70)]
    assert conversations(found.limit(0).select("topic", "message_id", "sent", "role", "text")).count() == 0
