"""Cell extraction from stored pages (the pages are made up for the test)."""

from stratarates.sources.html import extract_html_cells

PAGE = """<html><body><p>intro</p>
<TABLE class="x"><tr><TH>Código</TH><th>Región</th></tr>
<tr><td> XR-AB&nbsp;</td><td>A &amp; B &lt;x&gt; &quot;q&quot;</td></tr>
<tr><td><b>bold</b> text</td><td>
 Ñandú </td></tr></TABLE>
<table><thead><tr><th>h</th></tr></thead><tbody><tr><td>1</td></tr></tbody></table>
</body></html>"""


def test_cells_positions_and_text(spark):
    pages = spark.createDataFrame([(1, "u/area-region", PAGE), (2, "u/x", "<html>Error 503</html>")], "page_id BIGINT, url STRING, html STRING")
    rows = sorted(tuple(r) for r in extract_html_cells(pages).collect())
    assert rows == [
        (1, "u/area-region", 1, 1, 1, True, "Código"),
        (1, "u/area-region", 1, 1, 2, True, "Región"),
        (1, "u/area-region", 1, 2, 1, False, "XR-AB"),
        (1, "u/area-region", 1, 2, 2, False, 'A & B <x> "q"'),
        (1, "u/area-region", 1, 3, 1, False, "bold text"),
        (1, "u/area-region", 1, 3, 2, False, "Ñandú"),
        (1, "u/area-region", 2, 1, 1, True, "h"),
        (1, "u/area-region", 2, 2, 1, False, "1"),
    ]
