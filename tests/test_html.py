import pyarrow as pa

from payledger.operators import extract
from payledger.operators.html import PART_BYTES, parse_html, parse_pages, parsed_batches


def test_cells_take_first_text_node_of_direct_td():
    doc = parse_html("<table><tr><td>A<br>B</td><td> <b>x</b></td><td></td>"
                     "<td>&nbsp;</td><th>head</th><td><i>in</i>tail</td></tr></table>")
    assert doc["rows"][0]["cells"] == ["A", " ", None, "\xa0", "in"]


def test_tables_numbered_in_start_tag_order_with_nested_rows_in_range():
    doc = parse_html("<table><tr><td><table><tr><td>n</td></tr></table></td></tr>"
                     "<tr><td>o</td></tr></table><table><tr><td>z</td></tr></table>")
    assert doc["ntables"] == 3
    rows = doc["rows"]
    assert [(r["table_idx"], r["row_idx"], r["doc_row_idx"]) for r in rows] == [(0, 0, 0), (1, 0, 1), (0, 1, 2), (2, 0, 3)]
    outer = doc["tables"][0]
    assert (outer["first_row"], outer["end_row"]) == (0, 3)
    assert rows[0]["cells"] == ["n"]  # first text node anywhere inside the cell


def test_unclosed_cells_and_rows_end_at_next_cell_row_or_table_end():
    doc = parse_html("<table><tr><td>a<td>b<tr><td>c</table><p>after")
    assert [r["cells"] for r in doc["rows"]] == [["a", "b"], ["c"]]


def test_row_outside_table_has_no_table():
    doc = parse_html("<tr><td>loose</td></tr><table><tr><td>t</td></tr></table>")
    assert doc["rows"][0]["table_idx"] is None and doc["rows"][0]["row_idx"] is None
    assert doc["rows"][1]["table_idx"] == 0


def test_links_in_document_order_with_entities_decoded_and_cut_off_markup():
    doc = parse_html("<a href='a?x=1&amp;y=2'>one</a><a name='n'>no href</a>"
                     "<table><tr><td><a href='b'>2</a></td></tr></table><a href='c'>3</a><a href=\"d")
    assert [(l["pos"], l["href"], l["text"]) for l in doc["links"]] == [(0, "a?x=1&y=2", "one"), (1, "b", "2"), (2, "c", "3")]
    table = doc["tables"][0]
    assert (table["first_link"], table["end_link"]) == (1, 2)


def test_null_and_empty_pages():
    assert parse_html(None) is None
    doc = parse_html("")
    assert doc["ntables"] == 0 and doc["rows"] == [] and doc["links"] == []


def test_row_texts_include_all_cell_text_nodes():
    doc = parse_html("<table><tr><td>State :</td><td> X </td><th>h</th></tr></table>", texts=True)
    assert doc["rows"][0]["texts"] == ["State :", " X ", "h"]


def test_spark_parse_matches_python_parse_and_last_table_links(spark):
    html = ("<table><tr><td><a href='x'>1</a></td></tr></table>"
            "<table><tr><td><a href='p1'>a</a><table><tr><td><a href='p2'>b</a></td></tr></table></td></tr></table>")
    pages = spark.createDataFrame([(1, "u", html), (2, "v", "<p>no table <a href='q'>q</a></p>"), (3, "w", None)],
                                  "page_id long, url string, html string")
    parsed = parse_pages(pages)
    links = {(r.page_id, r.pos, r.url) for r in extract.last_table_links(parsed, base="B/").collect()}
    # The last table is the one whose start tag comes last: here the nested one.
    assert links == {(1, 0, "B/p2")}
    rows = extract.table_rows(parsed).orderBy("page_id", "doc_row_idx").collect()
    assert [(r.table_idx, r.doc_row_idx, list(r.cells)) for r in rows] == [
        (0, 0, ["1"]), (1, 1, ["a"]), (2, 2, ["b"])]


def test_a_large_batch_is_parsed_in_parts_of_bounded_size():
    # Invented pages: many short ones, one without html and one longer than a part.
    pages = [f"<table><tr><td>{i}</td></tr></table>" + " " * 5_000 for i in range(1_000)]
    pages[10], pages[500] = None, pages[500] + " " * PART_BYTES
    batch = pa.record_batch({"page_id": list(range(1_000)), "html": pages})
    parts = list(parsed_batches(iter([batch])))
    assert max(sum(len(pages[i] or "") for i in p["page_id"].to_pylist()) for p in parts if p.num_rows > 1) <= PART_BYTES
    found = [(i, doc and doc["rows"][0]["cells"]) for p in parts for i, doc in zip(p["page_id"].to_pylist(), p["doc"].to_pylist())]
    assert found == [(i, None if i == 10 else [str(i)]) for i in range(1_000)]
