import pyarrow as pa
import pytest

from postfold.sources import html_parse as H
from postfold.sources import pages as P

# A listing page cut down to three data columns (made up for the test).
LISTING = """
<div class="explorer-header"><h2>1 Companies</h2></div>
<table>
  <tr><td></td><td><a>Company</a></td><td><a>Net Assets</a></td><td><a>Address</a></td><td></td></tr>
  <tr><td>1</td><td>
     <a>Ash &amp; Oak Ltd</a>
     <div>1 High Street, Town, AL2 3BJ</div>
  </td><td>£8.2m</td><td>1 High Street, Town, AL2 3BJ</td><td></td></tr>
  <tr><td>2<td>Bare Cell<td>–<td>x<td>
</table>
<table><tr><td>second table</td></tr></table>
"""


def test_first_table_rows_and_cells():
    rows = H.first_table(LISTING)
    assert rows[0] == ["", "Company", "Net Assets", "Address", ""]
    assert rows[1] == ["1", "Ash & Oak Ltd  1 High Street, Town, AL2 3BJ", "£8.2m", "1 High Street, Town, AL2 3BJ", ""]
    assert rows[2] == ["2", "Bare Cell", "–", "x", ""]
    assert len(rows) == 3


def test_nested_table_stays_in_its_cell():
    page = "<table><tr><th>A</th><th>B</th></tr><tr><td><table><tr><td>in</td></tr></table>x</td><td>y</td></tr></table>"
    assert H.first_table(page) == [["A", "B"], ["in  x", "y"]]


def test_page_without_table():
    assert H.first_table("<html><body><p>Please verify you are human</p></body></html>") is None


def test_folder_links_first_block_only():
    page = """
    <nav><a href="/x">nav</a></nav>
    <div class="folders">
      <a href="explorer/postcode/al2-3bj">AL2 3BJ</a>
      <a href="https://listings.example/explorer/postcode/al2-3bl">AL2 <b>3BL</b></a>
      <br>
      <a>Back</a>
      <a href="q?a=1&amp;b=2">Q</a>
    </div>
    <div class="folders"><a href="explorer/postcode/zz99-9zz">Sample</a></div>
    """
    assert H.folder_links(page) == [
        ("explorer/postcode/al2-3bj", "AL2 3BJ"),
        ("https://listings.example/explorer/postcode/al2-3bl", "AL2 3BL"),
        (None, "Back"),
        ("q?a=1&b=2", "Q"),
    ]


def test_folder_links_without_block():
    assert H.folder_links("<div class='other'><a href='x'>x</a></div>") == []


def test_header_heading():
    assert H.header_heading(LISTING) == "1 Companies"
    assert H.header_heading('<div class="a explorer-header b"><span>x</span><h2> 1,234  Companies </h2></div>') == " 1,234  Companies "
    assert H.header_heading("<h2>5 Companies</h2>") is None
    assert H.header_heading('<div class="explorer-header"><p>none</p></div><h2>3</h2>') is None


def test_script_content_is_not_markup():
    page = "<table><tr><td>A</td><td><script>var s = '<td>x</td>';</script>B</td></tr></table>"
    assert H.first_table(page) == [["A", "B"]]


@pytest.mark.parametrize(("parse", "found"), [(P._parse_tables, 2), (P._parse_headings, 1), (P._parse_links, 1)])
def test_a_large_batch_is_read_a_few_pages_at_a_time(parse, found):
    n, page = 1001, LISTING + '<div class="folders"><a href="/al">AL</a></div>'
    batch = pa.RecordBatch.from_pydict({"capture_id": list(range(n)), "url": ["u"] * n, "cycle": pa.array([1] * n, pa.int32()), "html": [page] * n})
    parts = [part["capture_id"].to_pylist() for part in parse(iter([batch]))]
    assert max(len(set(ids)) for ids in parts) <= 100
    assert [i for ids in parts for i in ids] == [i for i in range(n) for _ in range(found)]
