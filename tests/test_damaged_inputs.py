"""Pages, seed lists, dates and log lines that are damaged or unusual. All of them are made up."""

from payledger.functions.parse import dmy_date
from payledger.operators.html import parse_html
from payledger.sources.objects import parse_run_logs
from payledger.sources.seeds import scan_url_csv, scan_url_json, unparsable_json


def cells(html):
    return [row["cells"] for row in parse_html(html)["rows"]]


def test_bare_less_than_sign_belongs_to_the_text():
    page = "<table><tr><td>A < B<br>C</td><td>1 <2</td></tr></table>"
    assert cells(page) == [["A < B", "1 <2"]]
    assert parse_html(page, texts=True)["rows"][0]["texts"] == ["A < B", "C", "1 <2"]


def test_tag_cut_off_at_the_end_is_no_text():
    for end in ("<", "<t", "</td", '<a href="x', "<br "):
        assert cells(f"<table><tr><td>A</td><td>{end}") == [["A", None]], end


def test_csv_line_with_empty_first_field(spark):
    text = 'sr,url,fto_no\n,x,y\n"1,2",z,\n\n,,'
    seeds = spark.createDataFrame([(1, "f", "csv", text), (2, "g", "csv", "sr,name\n1,b"), (3, "h", "csv", "")],
                                  "file_id long, file_name string, format string, content string")
    assert sorted(map(tuple, scan_url_csv(seeds).collect())) == [(1, 2, "x"), (1, 3, "z"), (1, 5, "")]


def test_csv_fields_of_a_megabyte(spark):
    long = ["x" * 1_000_000, 'say ""hi"", ' * 80_000]
    text = "sr,url,name\n" + "\n".join(f'{i},"{field}",b' for i, field in enumerate(long)) + "\n" + "y" * 1_000_000 + ",u,"
    seeds = spark.createDataFrame([(1, "f", "csv", text)], "file_id long, file_name string, format string, content string")
    assert [r.url for r in scan_url_csv(seeds).orderBy("line_no").collect()] == [long[0], long[1].replace('""', '"'), "u"]


def test_json_lists_and_reasons(spark):
    texts = ['["a", 1, null, "b"]', '["a", "b', '{"a": 1}', "", " [ ] "]
    seeds = spark.createDataFrame([(i, "f", "json", t) for i, t in enumerate(texts)],
                                  "file_id long, file_name string, format string, content string")
    assert sorted(map(tuple, scan_url_json(seeds).collect())) == [(0, 0, "a"), (0, 3, "b")]
    assert sorted((r.file_id, r.reason) for r in unparsable_json(seeds).collect()) == [
        (1, "invalid_json"), (2, "not_an_array"), (3, "invalid_json")]


def test_json_list_over_128_megabytes(spark):
    seeds = spark.sql("""SELECT 1L AS file_id, 'f' AS file_name, 'json' AS format,
                         concat('["', repeat(concat(repeat('u', 9990), '","'), 13500), 'last"]') AS content""")
    assert scan_url_json(seeds).count() == 13_501


def test_days_and_months_have_at_most_two_digits(spark):
    texts = ["5/4/2020", "05/04/2020", "005/4/2020", "5/004/2020", "30/02/2021", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [str(r.d) for r in rows.select("i", dmy_date("t").alias("d")).orderBy("i").collect()]
    assert got == ["2020-04-05", "2020-04-05", "None", "None", "None", "None", "None"]


def test_short_log_line_gives_nulls(spark):
    lines = "scrapy, 12, None, 2021-01-02 03:04:05, a.py, run, 20,  done\nscrapy, 7, x, y\nscrapy"
    objects = spark.createDataFrame([("logs/a.csv", lines)], "object_key string, content string")
    got = [(r.line_no, r.lineno, r.exc_info, r.levelno, r.message) for r in parse_run_logs(objects).orderBy("line_no").collect()]
    assert got == [(1, 12, "None", 20, "done"), (2, 7, None, None, None), (3, None, None, None, None)]
