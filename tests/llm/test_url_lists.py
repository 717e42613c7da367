import datetime as dt

from landfall.llm.url_lists import active_intervals, judge_captures

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
ENTRIES = "list string, pattern string, action string, since timestamp"
CAPTURES = "page_id long, url string, fetched_at timestamp, pattern string, list string"


def test_entries_become_intervals(spark):
    rows = [("a", "Bad.example", "add", DAY(1)), ("a", "bad.example", "add", DAY(1)), ("a", "bad.example", "remove", DAY(5)), ("a", "bad.example", "add", DAY(9)),
            ("b", "bad.example/x/", "add", DAY(2)), ("b", "bad.example/x", "remove", DAY(2)), ("b", None, "add", DAY(2)), ("b", "c.example", "add", None)]
    found = active_intervals(spark.createDataFrame(rows, ENTRIES)).collect()
    assert sorted(map(tuple, found)) == [("a", "bad.example", DAY(1), DAY(5)), ("a", "bad.example", DAY(9), None)]


def test_captures_meet_the_list_of_their_time(spark):
    entries = spark.createDataFrame([
        ("ads", "bad.example", "add", DAY(1)), ("ads", "bad.example", "remove", DAY(5)),
        ("spam", "sub.bad.example", "add", DAY(3)), ("spam", "ok.example/shop/old", "add", DAY(0))], ENTRIES)
    cases = [("http://bad.example/", 0, []), ("http://bad.example/", 1, ["ads"]), ("https://u:p@SUB.Bad.Example.:8080/x?y#z", 4, ["ads", "spam"]),
             ("http://sub.bad.example", 5, ["spam"]), ("http://notbad.example/bad.example", 2, []), ("http://ok.example/shop/old/page?x", 2, ["spam"]),
             ("http://ok.example/shop/older", 2, []), ("//ok.example//shop//old", 2, ["spam"]), (None, 2, []), ("", 2, []), ("http://bad.example", None, []),
             ("http://ok.example/" + "a/" * 5000, 2, [])]
    rows = [(k, url, None if day is None else DAY(day), "x", "y") for k, (url, day, _) in enumerate(cases)]
    found = judge_captures(spark.createDataFrame(rows, CAPTURES), entries).collect()
    assert {r.capture_id: r.lists for r in found} == {k: lists for k, (_, _, lists) in enumerate(cases)}
    assert len(found) == len(cases) and all(r.refused == bool(r.lists) for r in found)
    assert next(r.pattern for r in found if r.capture_id == 2) == "sub.bad.example"


def test_no_entries_and_no_captures(spark):
    none = spark.createDataFrame([], ENTRIES)
    one = spark.createDataFrame([(1, "http://a.example", DAY(1), "", "")], CAPTURES)
    assert [tuple(r) for r in judge_captures(one, none).collect()] == [(1, False, [], None)]
    assert judge_captures(one.where("false"), none).count() == 0


def test_rows_without_or_with_the_same_id_are_judged_apart(spark):
    entries = spark.createDataFrame([("ads", "bad.example", "add", DAY(3))], ENTRIES)
    rows = [(i, url, DAY(day), "", "") for i in (None, 5) for url, day in (("http://bad.example", 1), ("http://bad.example", 4), ("http://ok.example", 4))]
    found = judge_captures(spark.createDataFrame(rows + rows[:2], CAPTURES), entries).collect()
    assert sorted((r.capture_id or 0, r.refused) for r in found) == [
        (0, False), (0, False), (0, False), (0, True), (0, True), (5, False), (5, False), (5, True)]
