"""The fast row extractor for plainly-formed game logs agrees with the element-tree parser."""

import os

import pyarrow.parquet as pq
import pytest

from pitchside.sources import pages as P


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_plain_rows_equal_tree_rows_on_stored_pages(folder):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, folder, "profile_pages.parquet")
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), folder, "profile_pages.parquet")
    docs = pq.read_table(path, columns=["html"]).column("html").to_pylist()
    for doc in docs:
        at = doc.lower().find("<player-profile-table")
        fragment = doc[at:] if at >= 0 else None
        assert P.game_log_rows(fragment) == P.game_log_rows(doc, plain=False)


@pytest.mark.parametrize("table", [
    "<table><tr><th>A</th></tr><tr><td>x</td></tr><tr><td>1<td>2</tr></table>",
    "<table><tr><th>A</th></tr><!-- c --><tr><td>x</td></tr><tr><td>1</td></tr></table>",
    "<table><tr><th>A</th><th/></tr><tr><td>x</td></tr><tr><td>1</td></tr></table>",
    "<table><tr><th>A</th></tr><tr><td><table><tr><td>in</td></tr></table></td></tr>"
    "<tr><td>1</td></tr></table>",
])
def test_irregular_markup_falls_back_to_tree(table):
    fragment = "<player-profile-table>" + table + "</player-profile-table>"
    assert P.plain_table_rows(fragment) is None
    assert P.game_log_rows(fragment) == P.game_log_rows(fragment, plain=False)


def test_signs_in_attributes_and_longer_element_names(spark):
    # Markup made up for this test.
    from pitchside.sources.pages import game_log_rows, page_fragments

    table = ('<table><tr title="a > b"><th>Date</th><th>Opp</th></tr><tr><td>all</td><td></td></tr>'
             '<tr><td class="x>y"><a title="Home > Away">Aug 1</a></td><td>ABC</td></tr></table>')
    page = f"<player-profile-table-head><table></table></player-profile-table-head><player-profile-table>{table}</player-profile-table>"
    fragment = page_fragments(spark.createDataFrame([(1, page)], "capture_id long, html string")).first()["fragment"]
    assert fragment.startswith("<player-profile-table>")
    rows = game_log_rows(fragment)
    assert [r["cell_values"] for r in rows] == [["Aug 1", "ABC"]] and not rows[0]["page_unknown_key"]
